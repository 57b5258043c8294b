"""Data quality checks on landed price files for missing, duplicate, late and conflicting data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.dates import (
    day_literal,
    format_period,
    truncate_to_day,
    truncate_to_month,
)
from macrotide.functions.numbers import is_positive, nan_to_null
from macrotide.functions.text import parse_date
from macrotide.operators.joins import join_lookup
from macrotide.operators.marks import get_watermark
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.rows import is_after_watermark
from macrotide.operators.spines import month_spine
from macrotide.plans.prices.observations import SERIES_KEY
from macrotide.scratch import materialize
from macrotide.settings import REPORTING_DATE
from macrotide.sources.datasets import PRICE_KEY, PRICE_TABLE, read_dataset
from macrotide.sources.landing import ANNUAL_PRICE_PREFIX, MONTHLY_PRICE_FILE_PATTERN


def compute_file_watermarks(feed: DataFrame) -> DataFrame:
    """Compute each ``source_file``'s ``file_mark``: the latest date in all files sorting before it.

    This is the watermark that an incremental load would have when the file arrives.
    """
    last_day = F.max("date").cast("date").alias("last_day")
    file_max_dates = materialize(feed.groupBy("source_file").agg(last_day))
    ordered_files = OrderedGroups.measured(file_max_dates, [], ["source_file"])
    return (
        ordered_files.max_before("file_mark", F.col("last_day")).rows().drop("last_day")
    )


def count_defects_by_file(
    feed: DataFrame, items: DataFrame, premises: DataFrame
) -> DataFrame:
    """Count rows per source file and defect type. A row may have multiple defects."""
    price = F.col("price")
    normalised = feed.withColumn("price", nan_to_null(price))
    key_groups = OrderedGroups.measured(normalised, PRICE_KEY, ["seq"])
    enriched = key_groups.with_totals(
        first_seq=F.min("seq"), first_price=F.min_by(price, "seq")
    ).rows()
    for lookup, join_key in ((items, "item_code"), (premises, "premise_code")):
        lookup_keys = (
            lookup.select(join_key)
            .distinct()
            .withColumn(f"listed_{join_key}", F.lit(True))
        )
        enriched = join_lookup(enriched, lookup_keys, [join_key], sized_on=feed)

    def is_unmatched(join_key: str) -> Column:
        return F.col(join_key).isNotNull() & F.col(f"listed_{join_key}").isNull()

    has_null_key = F.isnull("date") | F.isnull("premise_code") | F.isnull("item_code")
    is_duplicate = ~has_null_key & (F.col("seq") > F.col("first_seq"))
    row_checks = {
        "null_keys": has_null_key,
        "bad_prices": price.isNull() | ~is_positive(price),
        "repeats": is_duplicate,
        "conflicts": is_duplicate & ~price.eqNullSafe(F.col("first_price")),
    }
    lookup_checks = {
        "unknown_items": is_unmatched("item_code"),
        "unknown_premises": is_unmatched("premise_code"),
    }
    # Aggregate by day so that watermarks and late rows can be derived without another scan.
    daily_counts = materialize(
        enriched.groupBy("source_file", F.col("date").cast("date")).agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in (row_checks | lookup_checks).items()
            ],
        )
    )
    late_row_count = F.when(
        F.col("date") <= F.col("file_mark"), F.col("row_count")
    ).otherwise(0)
    return (
        join_lookup(
            daily_counts, compute_file_watermarks(daily_counts), ["source_file"]
        )
        .groupBy("source_file")
        .agg(
            *[F.sum(name).alias(name) for name in ("row_count", *row_checks)],
            F.sum(late_row_count).alias("late_rows"),
            *[F.sum(name).alias(name) for name in lookup_checks],
        )
    )


def list_months_to_load(
    feed: DataFrame, watermark: date | None, today: date
) -> DataFrame:
    """List each month from ``watermark`` to ``today`` with its file's total and new row counts.

    Both end months are included. Without a watermark, the list starts at the earliest monthly file.
    """
    if watermark:
        feed = feed.where(F.col("source_file") >= f"prices_{watermark.isoformat()[:7]}")
    file_counts = feed.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_after_watermark(F.col("date"), watermark)).alias("new_rows"),
    )
    year_month = F.regexp_extract(
        "source_file", rf"\A{MONTHLY_PRICE_FILE_PATTERN}\z", 1
    )
    landed_files = file_counts.withColumn(
        "month", parse_date(F.concat(year_month, F.lit("-01")))
    )

    start = watermark or landed_files.agg(F.min("month")).first()[0]
    single_row = feed.sparkSession.range(1, numPartitions=1)
    expected_months = month_spine(single_row, day_literal(start), day_literal(today))
    return expected_months.join(landed_files, "month", "left").select(
        format_period(F.col("month"), "MONTH").alias("month"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
        F.isnull("row_count").alias("missing"),
    )


def find_archive_mismatches(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the keys on which the annual and monthly files differ, within overlapping months.

    Each source is deduplicated to its first row per day, premise and item.
    """
    comparison_key = ["day", *SERIES_KEY]

    def prepare_source(df: DataFrame, day: Column, source_name: str) -> DataFrame:
        projected = df.select(
            day.alias("day"), *SERIES_KEY, F.col("seq").alias(source_name), "price"
        )
        return projected.dropna(subset=comparison_key).withColumn(
            "month", truncate_to_month(F.col("day"))
        )

    annual_files = archive.where(F.col("source_file").startswith(ANNUAL_PRICE_PREFIX))
    annual = prepare_source(annual_files, parse_date(F.col("date")), "archive")
    # Literal bounds allow Parquet predicate pushdown to skip most of the much larger feed.
    first_month, last_month = map(
        day_literal, annual.agg(F.min("month"), F.max("month")).first()
    )
    start = truncate_to_day(first_month)
    end = truncate_to_day(F.add_months(last_month, 1))
    in_archive_range = (F.col("date") >= start) & (F.col("date") < end)
    monthly = prepare_source(
        feed.where(in_archive_range), F.col("date").cast("date"), "feed"
    )

    combined = annual.unionByName(monthly, allowMissingColumns=True)
    presence_flags = [
        (F.count(name) > 0).alias(f"in_{name}") for name in ("archive", "feed")
    ]
    shared_months = (
        combined.groupBy("month").agg(*presence_flags).where("in_archive AND in_feed")
    )

    # The overlap is small, so filter both sources to it before the single comparison shuffle.
    overlap = join_lookup(
        combined, materialize(shared_months.select("month")), ["month"], "left_semi"
    )
    compared = overlap.groupBy(*comparison_key).agg(
        *presence_flags,
        nan_to_null(F.min_by("price", "archive")).alias("archive_price"),
        nan_to_null(F.min_by("price", "feed")).alias("feed_price"),
    )
    mismatch_type = (
        F.when(~F.col("in_feed"), "archive_only")
        .when(~F.col("in_archive"), "feed_only")
        .when(~F.col("archive_price").eqNullSafe(F.col("feed_price")), "price_differs")
    )
    classified = compared.select(
        *comparison_key, mismatch_type.alias("finding"), "archive_price", "feed_price"
    )
    return classified.where(F.col("finding").isNotNull())


def price_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, conflicting, late and unmatched rows per price file."""
    return count_defects_by_file(
        read_dataset(spark, data_dir, "price_feed"),
        read_dataset(spark, data_dir, "item_lookup"),
        read_dataset(spark, data_dir, "premise_lookup"),
    )


def price_months_due(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """List the monthly files that the next incremental load needs and flag any that are missing."""
    watermark = get_watermark(read_dataset(spark, data_dir, "load_marks"), PRICE_TABLE)
    return list_months_to_load(
        read_dataset(spark, data_dir, "price_feed"), watermark, today
    )


def reconcile_archive_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the annual and monthly price files in their overlapping months."""
    return find_archive_mismatches(
        read_dataset(spark, data_dir, "price_archive"),
        read_dataset(spark, data_dir, "price_feed"),
    )
