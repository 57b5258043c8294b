"""Partitioning schemes that derive a table's partition key from one of its columns."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import GRAINS, day_literal, format_period

# The value Spark uses in directory names for a null partition key.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TimePartitioning:
    """Partition a date or timestamp column by hour, day, month or year, such as ``2024-03``."""

    field: str
    grain: str
    key_type = "string"

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"the grain {self.grain!r} is none of {', '.join(GRAINS)}")

    @property
    def name(self) -> str:
        return f"{self.field}_{self.grain.lower()}"

    def key(self) -> Column:
        return format_period(F.col(self.field), self.grain)

    def between(self, start: date, end: date) -> Column:
        """Return a predicate for rows dated from ``start`` to ``end``, inclusive."""
        return (
            F.col(self.field).cast("date").between(day_literal(start), day_literal(end))
        )

    def overlaps(self, partition_key: str, start: date, end: date) -> bool:
        """Return whether the partition overlaps the inclusive date range."""
        period = partition_key.partition("T")[0]
        return str(start)[: len(period)] <= period <= str(end)[: len(period)]


@dataclass(frozen=True)
class RangePartitioning:
    """Partition an integer column into fixed-width ranges, keyed by their lower bound."""

    field: str
    interval: int
    key_type = "long"

    def __post_init__(self) -> None:
        if not 0 < self.interval < 2**63:
            raise ValueError(
                f"the interval {self.interval} is no positive 64-bit integer"
            )

    @property
    def name(self) -> str:
        return f"{self.field}_range"

    def key(self) -> Column:
        return F.col(self.field) - F.pmod(self.field, F.lit(self.interval))

    def between(self, start: int, end: int) -> Column:
        """Return a predicate for values from ``start`` to ``end``, inclusive."""
        return F.col(self.field).between(start, end)

    def overlaps(self, partition_key: str, start: int, end: int) -> bool:
        """Return whether the partition overlaps the inclusive value range."""
        return start - self.interval < int(partition_key) <= end


Partitioning = TimePartitioning | RangePartitioning


def partition_key_to_string(key: Column) -> Column:
    """Format a partition key as it appears in the partition's directory name."""
    return F.coalesce(key.cast("string"), F.lit(NULL_PARTITION_VALUE))


def collect_partition_keys(df: DataFrame, partitioning: Partitioning) -> set[str]:
    """Collect the distinct partition keys of ``df``, formatted by :func:`partition_key_to_string`."""
    return {
        row[0]
        for row in df.select(partition_key_to_string(partitioning.key()))
        .distinct()
        .collect()
    }
