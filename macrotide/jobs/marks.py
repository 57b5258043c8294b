"""Persistent watermarks for incremental loads."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.text import parse_date
from macrotide.operators.marks import (
    get_watermark,
    compute_high_watermarks,
    upsert_watermarks,
    check_staleness,
)
from macrotide.settings import LOCAL_TIMEZONE, REPORTING_DATE
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sources.datasets import (
    BOND_DATASETS,
    PRICE_TABLE,
    SCHEMAS,
    create_local_df,
    read_dataset,
)

LABOUR_TABLE = "labour_monthly"


@dataclass(frozen=True)
class WatermarkStore:
    """Per-table watermarks stored at ``location``. Updates are atomic."""

    spark: SparkSession
    location: str

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.location, SCHEMAS["load_marks"])

    def read(self) -> DataFrame:
        """Return all watermarks as ``tablename`` and ``latest_date`` columns."""
        return self._table.read()

    def get(self, table_name: str) -> date | None:
        """Return a table's watermark, or ``None`` if it is missing or cannot be parsed."""
        return get_watermark(self.read(), table_name)

    def replace(self, watermarks: DataFrame) -> None:
        """Overwrite all watermarks, for example when migrating from another system."""
        self._table.replace(watermarks)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert the watermarks in ``updates``, leaving those of other tables unchanged."""
        self.replace(upsert_watermarks(self.read(), updates))

    def set(self, table_name: str, watermark: date) -> None:
        """Set the watermark for one table."""
        self.upsert(
            create_local_df(
                self.spark, [(table_name, watermark.isoformat())], SCHEMAS["load_marks"]
            )
        )


def compute_source_watermarks(
    feed: DataFrame, records: DataFrame, labour: DataFrame
) -> DataFrame:
    """Compute high watermarks for the price feed, each bond dataset and the labour statistics."""
    bonds = records.where(F.col("dataset").isin(*BOND_DATASETS))
    return (
        compute_high_watermarks(feed, F.col("date"), F.lit(PRICE_TABLE))
        .unionByName(
            compute_high_watermarks(
                bonds, parse_date(F.col("trading_date")), F.col("dataset")
            )
        )
        .unionByName(
            compute_high_watermarks(labour, F.col("date"), F.lit(LABOUR_TABLE))
        )
    )


def stale_tables(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Report which tables are stale at the local start of ``today`` and one second before it."""
    midnight = datetime.combine(today, time.min, ZoneInfo(LOCAL_TIMEZONE))
    check_times = [midnight - timedelta(seconds=1), midnight]
    return check_staleness(read_dataset(spark, data_dir, "load_marks"), check_times)
