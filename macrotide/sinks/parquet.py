"""Shared read and write helpers for all stored Parquet data."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide.sinks.partitioning import partition_key_to_string
from macrotide.sources.datasets import create_local_df

MAX_FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class WriteResult:
    """The row count, partition keys and file name prefix of a single write."""

    rows: int
    partition_keys: list[str]
    file_prefix: str
    noted: list = field(default_factory=list)


def write_batched(
    rows: DataFrame,
    folder: str,
    partition_column: str | None = None,
    max_rows: int = MAX_FILE_ROWS,
    note: Column | None = None,
) -> WriteResult:
    """Append rows to a Parquet directory, in non-empty files of at most ``max_rows`` rows.

    The distinct values of ``note``, which must be low-cardinality, are collected during the write.
    """
    if partition_column:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rows = rows.hint("rebalance", partition_column)
    elif rows.isEmpty():
        # For an unpartitioned write, Spark would create an empty file.
        return WriteResult(0, [], f"none-{uuid4().hex}")
    return write_as_dealt(rows, folder, partition_column, max_rows, note)


def write_as_dealt(
    rows: DataFrame,
    folder: str,
    partition_column: str | None = None,
    max_rows: int = MAX_FILE_ROWS,
    note: Column | None = None,
) -> WriteResult:
    """Append rows like :func:`write_batched`, without rebalancing or checking for empty input."""
    metric_exprs = [F.count("*").alias("rows")]
    if partition_column:
        metric_exprs.append(
            F.collect_set(partition_key_to_string(F.col(partition_column))).alias(
                "keys"
            )
        )
    if note is not None:
        metric_exprs.append(F.collect_set(note).alias("noted"))

    write_id, observation = uuid4(), Observation()
    file_prefix = f"part-{write_id.hex[:12]}"
    writer = (
        rows.observe(observation, *metric_exprs)
        .write.mode("append")
        .option("maxRecordsPerFile", max_rows)
        .option("mapreduce.output.basename", file_prefix)
        # Use a separate staging directory so the commit cannot include a crashed write's output.
        .option("mapreduce.job.application.attempt.id", write_id.int % 2**31)
    )
    writer.parquet(folder, partitionBy=partition_column)
    metrics = observation.get
    partition_keys, note_values = (
        list(metrics.get(name, ())) for name in ("keys", "noted")
    )
    return WriteResult(metrics["rows"], partition_keys, file_prefix, note_values)


def write_id_from_path(file_path: Column) -> Column:
    """Extract the parent directory and file name prefix that identify the write behind a file."""
    relative_path = F.substring_index(file_path, "/", -2)
    return F.regexp_replace(relative_path, "(/part-[0-9a-f]{12})-.*", "$1")


def read_folders(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    file_prefix: str = "",
) -> DataFrame:
    """Read Parquet files from zero or more directories, optionally filtered by file name prefix."""
    if not folders:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(
        *sorted(folders), pathGlobFilter=f"{file_prefix}*"
    )
