"""Load watermarks: the latest date in each table, stored as (tablename, latest_date) strings."""

from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import format_period
from macrotide.functions.text import parse_date
from macrotide.settings import LOCAL_TIMEZONE


def to_local_date(timestamp: datetime, timezone: str = LOCAL_TIMEZONE) -> date:
    """Return the date in ``timezone`` for a timestamp, which must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"the instant {timestamp} has no time zone")
    return timestamp.astimezone(ZoneInfo(timezone)).date()


def _max_watermark() -> Column:
    return F.max(parse_date(F.col("latest_date")))


def get_watermark(watermarks_df: DataFrame, table_name: str) -> date | None:
    """Return the latest parseable watermark for this exact table name, or None."""
    return (
        watermarks_df.where(F.col("tablename") == table_name)
        .agg(_max_watermark())
        .first()[0]
    )


def compute_high_watermarks(
    df: DataFrame, timestamp: Column, table_name: Column
) -> DataFrame:
    """Return the date of each table's latest ``timestamp``, omitting tables that have none."""
    latest_df = df.groupBy(table_name.alias("tablename")).agg(
        F.max(timestamp).alias("latest")
    )
    formatted_date = format_period(F.col("latest"), "DAY")
    return latest_df.dropna().select("tablename", formatted_date.alias("latest_date"))


def upsert_watermarks(watermarks_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert by table name: update all matching rows, insert new tables and keep the rest."""
    renamed_df = updates_df.withColumnRenamed("latest_date", "update")
    return watermarks_df.join(renamed_df, "tablename", "full").select(
        "tablename", F.coalesce("update", "latest_date").alias("latest_date")
    )


def check_staleness(
    watermarks_df: DataFrame,
    timestamps: Sequence[datetime],
    timezone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """For each timestamp, flag tables ``stale`` if the watermark is missing or before ``today``."""
    by_table = watermarks_df.dropna(subset=["tablename"]).groupBy("tablename")
    dates = F.array(
        *[F.lit(to_local_date(timestamp, timezone)) for timestamp in timestamps]
    )
    checks_df = by_table.agg(_max_watermark().alias("mark")).select(
        F.explode(dates).alias("today"), "*"
    )
    return checks_df.withColumn(
        "stale", F.coalesce(F.col("mark") < F.col("today"), F.lit(True))
    )
