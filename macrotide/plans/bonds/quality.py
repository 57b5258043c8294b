"""Data quality checks for bond histories: invalid values, revisions, tenures and daily changes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.functions.documents import add_provenance
from macrotide.functions.numbers import rounded
from macrotide.functions.text import parse_date, parse_number
from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.rows import cast_columns, is_castable, find_cast_failures
from macrotide.operators.statistics import list_distinct_values
from macrotide.plans.bonds.movements import add_previous_quote
from macrotide.plans.bonds.records import HISTORY_KEY, QUOTE_KEY, get_quotes_by_series
from macrotide.settings import REPORTING_DATE
from macrotide.sources.datasets import BOND_FIELDS, BOND_MEASURES, read_dataset
from macrotide.sources.envelopes import explode_sources
from macrotide.sources.responses import FIRST_TRADING_DAY

FIELD_TYPES = {
    "trading_date": "date",
    "maturity_month": "integer",
    "maturity_year": "integer",
    **dict.fromkeys(BOND_MEASURES, "number"),
}


def find_invalid_fields(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return every field that fails type validation. If ``strict``, raise on any failure."""
    failures = find_cast_failures(records, FIELD_TYPES, "seq")
    if strict and (example := failures.first()):
        raise ValueError(
            f"record {example.seq}: {example.field} is no {example.expected}: {example.value!r}"
        )
    return failures


def cast_valid_records(records: DataFrame) -> DataFrame:
    """Keep the records that pass type validation and cast them. No value is silently nulled."""
    return cast_columns(records.where(is_castable(FIELD_TYPES)), FIELD_TYPES)


def find_coverage_gaps(records: DataFrame) -> DataFrame:
    """Find date ranges within each history that contain ``weekdays`` but have no records.

    A refresh only requests days from the resume date onward, so it never backfills these gaps. A
    single missing day may be a holiday or a failed request.
    """

    def count_weekdays_before(day: Column) -> Column:
        days_since_epoch_monday = F.datediff(day, F.lit(date(1970, 1, 5)))
        return 5 * F.floor(days_since_epoch_monday / 7) + F.least(
            F.weekday(day), F.lit(5)
        )

    record_dates = records.select(
        *HISTORY_KEY, parse_date(F.col("trading_date")).alias("day")
    )
    distinct_dates = record_dates.dropna().distinct()
    previous_date = F.lag("day").over(Window.partitionBy(*HISTORY_KEY).orderBy("day"))
    missing_weekdays = count_weekdays_before(F.col("day")) - count_weekdays_before(
        F.col("first_day")
    )
    return (
        distinct_dates.withColumns(
            {
                "first_day": F.date_add(previous_date, 1),
                "last_day": F.date_sub("day", 1),
            }
        )
        .withColumn("weekdays", missing_weekdays.cast("int"))
        .where(F.col("weekdays") > 0)
        .drop("day")
    )


def classify_duplicate_quotes(records: DataFrame) -> DataFrame:
    """Classify duplicate quotes by how their stored versions differ.

    ``repeated`` quotes have identical text, ``respelled`` quotes differ only in number formatting,
    and ``revised`` quotes differ in value.
    """
    value_columns = [name for name in BOND_FIELDS if name not in QUOTE_KEY]

    def normalize_value(text: Column) -> Column:
        number = parse_number(text)
        return F.struct(
            number.alias("number"), F.when(number.isNull(), text).alias("text")
        )

    def get_distinct_versions(duplicates: DataFrame) -> DataFrame:
        grouped = duplicates.groupBy(*QUOTE_KEY, "row_count", *value_columns)
        versions = grouped.agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
        return versions.withColumn(
            "meaning",
            F.array(*[normalize_value(F.col(name)) for name in value_columns]),
        )

    duplicate_kind = (
        F.when(F.count("*") == 1, "repeated")
        .when(F.min("meaning") == F.max("meaning"), "respelled")
        .otherwise("revised")
    )
    keyed_records = records.where(
        F.col("tenure").isNotNull() & F.col("trading_date").isNotNull()
    )
    # Most quotes are unique; filter those out first to avoid parsing and comparing their values.
    return (
        OrderedGroups.measured(keyed_records, QUOTE_KEY, ["seq"])
        .with_totals(row_count=F.count("*"))
        .where(F.col("row_count") > 1)
        .transform(get_distinct_versions)
        .aggregate(
            F.count("*").alias("versions"),
            duplicate_kind.alias("kind"),
            F.min_by("tra_yie_close", "first").alias("first_close"),
            F.max_by("tra_yie_close", "last").alias("last_close"),
            per=["row_count"],
        )
    )


def reconcile_daily_changes(quotes: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare each reported daily change with the change in closing yield.

    The default tolerance is half a unit in the last decimal place that the source publishes.
    """
    changes = add_previous_quote(quotes).select(
        *QUOTE_KEY,
        "previous_date",
        rounded(F.col("change")).alias("computed"),
        F.col("daily_change").alias("reported"),
    )
    within_tolerance = (
        rounded(F.abs(F.col("computed") - F.col("reported"))) <= tolerance
    )
    verdict = (
        F.when(within_tolerance, "match")
        .when(~within_tolerance, "mismatch")
        .otherwise("unknown")
    )
    return changes.withColumn("verdict", verdict)


def stamp_source_metadata(sources: DataFrame, today: date) -> DataFrame:
    """Mark the first entry of each ``data_sources`` array as collected today, with full coverage."""
    stamped_sources = add_provenance(
        F.col("data_sources"), today, since=FIRST_TRADING_DAY
    )
    return sources.withColumn("data_sources", stamped_sources)


def validate_bond_text(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return every bond field that fails type validation. If ``strict``, raise on any failure."""
    return find_invalid_fields(read_dataset(spark, data_dir, "bond_records"), strict)


def strictly_typed_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bond records that pass type validation, with dates and numbers cast."""
    return cast_valid_records(read_dataset(spark, data_dir, "bond_records"))


def bond_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing weekdays within each bond history so they can be backfilled."""
    return find_coverage_gaps(read_dataset(spark, data_dir, "bond_records"))


def bond_quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate quotes in each history and report whether their values changed."""
    return classify_duplicate_quotes(read_dataset(spark, data_dir, "bond_records"))


def verify_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source's reported daily yield change against the closing yields."""
    return reconcile_daily_changes(
        get_quotes_by_series(read_dataset(spark, data_dir, "bond_records"))
    )


def tenures_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each history's distinct raw tenure values in order of first appearance."""
    tenures = list_distinct_values(
        read_dataset(spark, data_dir, "bond_records"), "tenure", by=HISTORY_KEY
    )
    return tenures.select(
        *HISTORY_KEY, "tenure", "first_seq", "row_count", F.col("position").cast("int")
    )


def stamp_bond_provenance(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """List each history's sources, with the collection date and coverage set on the first one."""
    histories = (
        read_dataset(spark, data_dir, "bond_records").select(*HISTORY_KEY).distinct()
    )
    sources = stamp_source_metadata(
        read_dataset(spark, data_dir, "bond_sources"), today
    )
    history_sources = join_lookup(histories, sources, ["dataset"], "inner")
    return explode_sources(history_sources, F.col("data_sources"), *HISTORY_KEY)
