"""Incremental ingestion into the price table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide import files, scratch
from macrotide.functions.dates import format_period, truncate_to_day, whole_seconds
from macrotide.functions.numbers import nan_to_null
from macrotide.jobs.marks import WatermarkStore
from macrotide.operators.dedup import dedup_first, reduce_by_key
from macrotide.operators.joins import join_lookup, join_nulls_equal
from macrotide.operators.marks import to_local_date
from macrotide.operators.rows import filter_after_watermark
from macrotide.plans.prices.observations import SERIES_KEY, drop_null_keys
from macrotide.plans.prices.quality import compute_file_watermarks
from macrotide.scratch import materialize
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sinks.tables import Table
from macrotide.sources.datasets import PRICE_KEY, SCHEMAS, create_local_df, build_schema
from macrotide.sources.landing import find_monthly_files, read_deliveries

log = logging.getLogger(__name__)

_FILE_VERSION_SCHEMA = build_schema(name="string", version="string")


@dataclass(frozen=True)
class IngestReport:
    """Result of an incremental load. ``mark`` is the stored watermark after the load."""

    mark: date | None
    rows_loaded: int = 0
    days_loaded: list[date] = field(default_factory=list)
    missing_months: list[str] = field(default_factory=list)


def _deduplicate_prices(df: DataFrame, sized_on: DataFrame | None = None) -> DataFrame:
    # Estimate sizes on the series key to avoid reading dates, which may need parsing from strings.
    deduped = reduce_by_key(
        df, SERIES_KEY, lambda part: dedup_first(part, PRICE_KEY), sized_on
    )
    return deduped.withColumn("price", nan_to_null(F.col("price")))


def find_new_prices(
    landed: DataFrame, table: Table, watermark: date | datetime | None
) -> DataFrame:
    """Return the first row per key that is after the watermark and not yet stored.

    Timestamps are truncated to whole seconds. Only partitions from the watermark onward are checked
    for existing keys; there are none unless a previous run failed before advancing the watermark.
    """
    truncated = filter_after_watermark(landed, "date", watermark).withColumn(
        "date", whole_seconds(F.col("date"))
    )
    incoming = _deduplicate_prices(truncated).select(*PRICE_KEY, "price")
    existing = filter_after_watermark(
        table.read_since("date", watermark), "date", watermark
    )
    return join_nulls_equal(
        incoming, existing.select(*PRICE_KEY), PRICE_KEY, "left_anti"
    )


def ingest_prices(
    landing: str,
    table: Table,
    marks: WatermarkStore,
    now: datetime,
    labels: Mapping[str, object] | None = None,
) -> IngestReport:
    """Append the landed prices newer than the table's watermark, then advance the watermark.

    Rerunning after a failure at any point writes no duplicates. Months with no file are skipped
    and reported. ``labels`` supplies constant values for additional columns, such as a run ID.
    """
    table_name = table.spec.name
    watermark = marks.get(table_name)
    today = to_local_date(now)
    if watermark is not None and watermark >= today:
        log.info("%s is up to date", table_name)
        return IngestReport(watermark)

    monthly_files = find_monthly_files(table.spark, landing, watermark, today)
    if monthly_files.missing_months:
        log.warning(
            "no price file has landed for %s", ", ".join(monthly_files.missing_months)
        )
    landed = read_deliveries(
        table.spark, landing, monthly_files.landed, SCHEMAS["price_feed"]
    )
    new_prices = find_new_prices(landed, table, watermark)
    labelled = new_prices.withColumns(
        {column: F.lit(value) for column, value in (labels or {}).items()}
    )
    # A failed run may have written rows past the watermark; those count towards the new watermark.
    max_stored_date = (
        table.read_since("date", watermark).agg(F.max("date").cast("date")).first()[0]
    )
    rows_loaded, day_strings = table.append_noting(
        labelled, format_period(F.col("date"), "DAY")
    )
    days_loaded = [date.fromisoformat(day) for day in day_strings]

    new_watermark = max(
        filter(None, [*days_loaded, max_stored_date]), default=watermark
    )
    if new_watermark != watermark:
        marks.set(table_name, new_watermark)
    log.info(
        "%s: %d rows of %d days loaded, mark %s",
        table_name,
        rows_loaded,
        len(days_loaded),
        new_watermark,
    )
    return IngestReport(
        new_watermark, rows_loaded, days_loaded, monthly_files.missing_months
    )


def ingest_missing_prices(
    landing: str, table: Table, today: date, keep_undated: bool = False
) -> int:
    """Append the first row of each missing key, regardless of lateness, and return the row count.

    Timestamps are truncated to whole seconds. Only monthly files through ``today`` that are new or
    changed since the last call are read, and only the affected month partitions are scanned. Files
    are marked as processed after their rows are written, so a retry adds only what is missing.
    """
    spark = table.spark
    checkpoint_table = SnapshotTable(
        spark, f"{table.location}/_deliveries", _FILE_VERSION_SCHEMA
    )
    processed_versions = dict(checkpoint_table.read().collect())
    landed = find_monthly_files(spark, landing, None, today).landed
    current_versions = {
        name: files.get_path_version(spark, f"{landing}/{name}") for name in landed
    }
    pending_files = [
        name
        for name in landed
        if current_versions[name] != processed_versions.get(name)
    ]
    if not pending_files:
        return 0

    raw_df = read_deliveries(spark, landing, pending_files, SCHEMAS["price_feed"])
    filtered_df = raw_df if keep_undated else raw_df.dropna(subset=["date"])
    incoming = _deduplicate_prices(
        filtered_df.withColumn("date", whole_seconds(F.col("date")))
    )
    with scratch.scope():
        incoming = materialize(incoming.select(*PRICE_KEY, "price"))
        rows_added = table.append(table.without_stored_keys(incoming, list(PRICE_KEY)))
    checkpoint_table.replace(
        create_local_df(
            spark,
            list((processed_versions | current_versions).items()),
            _FILE_VERSION_SCHEMA,
        )
    )
    log.info(
        "%s: %d rows added from %d files",
        table.spec.name,
        rows_added,
        len(pending_files),
    )
    return rows_added


def split_by_lateness(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into on-time and late rows, keeping the first row per key in each.

    A row is late if its date is at or before the watermark set by earlier files. Late rows include
    a ``days_late`` column.
    """
    valid_df = drop_null_keys(feed)
    with_watermarks = join_lookup(
        valid_df, compute_file_watermarks(valid_df), ["source_file"]
    )
    is_late = F.coalesce(
        F.col("date") <= truncate_to_day(F.col("file_mark")), F.lit(False)
    )
    days_late = F.datediff("file_mark", F.col("date").cast("date")).alias("days_late")
    on_time, late = (
        _deduplicate_prices(with_watermarks.where(condition), valid_df)
        for condition in (~is_late, is_late)
    )
    return (
        on_time.select(*PRICE_KEY, "price"),
        late.select(*PRICE_KEY, "price", "source_file", days_late),
    )


def merge_late_prices(table: Table, late_prices: DataFrame) -> DataFrame:
    """Insert and return the late rows (one per key) whose keys are not yet in the table.

    No existing file is rewritten, and only months with late rows are read. Keys must match exactly;
    for a table with timestamps truncated to whole seconds, use :func:`ingest_missing_prices`.
    """
    inserted = materialize(
        table.without_stored_keys(materialize(late_prices), list(PRICE_KEY))
    )
    log.info(
        "%d late prices recovered", table.append(inserted.select(*PRICE_KEY, "price"))
    )
    return inserted
