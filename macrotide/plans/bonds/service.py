"""Inspect responses from the daily bond service and determine which days still need fetching."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.text import parse_date
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.spines import day_spine
from macrotide.scratch import materialize
from macrotide.settings import REPORTING_DATE
from macrotide.sources.datasets import (
    BOND_DATASETS,
    BOND_FIELDS,
    SECURITIES,
    read_dataset,
)
from macrotide.sources.responses import (
    FIRST_TRADING_DAY,
    decode_responses,
    drop_empty_responses,
    explode_datasets,
    read_responses,
    get_response_date,
    get_securities_records,
)

_HTTP_OK = 200


def get_resume_points(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``resume_date`` and ``empty_datasets`` of each market in either table.

    A market resumes from its latest stored day, which is refetched in case it was incomplete. If
    any of its histories has no dated record, it is fully reloaded from the day before the first
    trading day.
    """
    stored_days = records.select(
        "market_id", "dataset", parse_date(F.col("trading_date")).alias("day")
    )
    return get_resume_points_from_days(stored_days, responses)


def get_resume_points_from_days(
    stored_days: DataFrame, responses: DataFrame
) -> DataFrame:
    """Like :func:`get_resume_points`, from rows with at least each history's latest ``day``."""
    market_days = stored_days.unionByName(
        responses.select("market_id"), allowMissingColumns=True
    )
    names_if_empty = [
        F.when(F.count(F.when(F.col("dataset") == name, F.col("day"))) == 0, name)
        for name in BOND_DATASETS
    ]
    empty_datasets = F.array_compact(F.array(*names_if_empty))
    full_reload_date = F.lit(FIRST_TRADING_DAY - timedelta(days=1))
    return market_days.groupBy("market_id").agg(
        F.when(F.size(empty_datasets) == 0, F.max("day"))
        .otherwise(full_reload_date)
        .alias("resume_date"),
        empty_datasets.alias("empty_datasets"),
    )


def list_days_to_fetch(
    records: DataFrame, responses: DataFrame, today: date
) -> DataFrame:
    """List each day from a market's resume date through today, with its HTTP 200 response count."""
    success_counts = (
        responses.where(F.col("status") == _HTTP_OK)
        .groupBy("market_id", F.col("request_date").alias("day"))
        .count()
    )
    days_to_fetch = day_spine(
        get_resume_points(records, responses), F.col("resume_date"), F.lit(today)
    )
    return days_to_fetch.join(success_counts, ["market_id", "day"], "left").select(
        "market_id",
        "day",
        "resume_date",
        F.year("day").alias("year"),
        (F.datediff(F.lit(today), "day") + 1).alias("position"),
        F.coalesce("count", F.lit(0)).alias("answers"),
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response, including failed ones, with its dataset and record counts."""

    def count_records(records: Column) -> Column:
        return F.coalesce(F.array_size(records), F.lit(0))

    record_count = F.aggregate(
        F.map_values("data"), F.lit(0), lambda acc, x: acc + count_records(x)
    )
    securities_count = F.when(
        F.map_contains_key("data", SECURITIES), count_records(get_securities_records())
    )
    return decode_responses(responses).select(
        "response_id",
        "status",
        "is_json",
        "last_updated",
        F.array_size(F.map_keys("data")).alias("dataset_count"),
        record_count.alias("record_count"),
        securities_count.alias("securities_count"),
    )


def sort_responses(responses: DataFrame) -> DataFrame:
    """Number each market's non-empty responses in order of trading date, then update time."""
    non_empty_responses = drop_empty_responses(decode_responses(responses)).select(
        "response_id",
        "market_id",
        get_response_date().alias("trading_date"),
        "last_updated",
    )
    sort_keys = [
        F.asc_nulls_last("trading_date"),
        F.asc_nulls_last("last_updated"),
        "response_id",
    ]
    market_groups = OrderedGroups.measured(
        non_empty_responses, ["market_id"], sort_keys, sized_on=responses
    )
    return market_groups.number("position").rows()


def explode_response_fields(responses: DataFrame) -> DataFrame:
    """Explode the records of the three known datasets into one row per ``field`` and ``value``."""
    return explode_datasets(decode_responses(responses)).select(
        "response_id",
        "dataset",
        "record_no",
        F.explode("record").alias("field", "value"),
    )


def profile_schema_drift(responses: DataFrame) -> DataFrame:
    """Profile every observed dataset and field: frequency, empty values and first/last seen dates."""
    # Each record, even one with no fields, yields exactly one row where `place` is null or 0.
    field_values = explode_datasets(decode_responses(responses), names=None).select(
        "dataset",
        "request_date",
        F.posexplode_outer("record").alias("place", "field", "value"),
    )
    field_stats = materialize(
        field_values.groupBy("dataset", "field").agg(
            F.count("*").alias("records"),
            F.count_if(F.coalesce("value", F.lit("")) == "").alias("empty_values"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("records_opened"),
            F.min("request_date").alias("first_seen"),
            F.max("request_date").alias("last_seen"),
        )
    )
    return (
        OrderedGroups.measured(field_stats, ["dataset"], ["field"])
        .with_totals(all_records=F.sum("records_opened"))
        .rows()
        .where(F.col("field").isNotNull())
        .select(
            "dataset",
            "field",
            "records",
            "empty_values",
            (F.col("records") / F.col("all_records")).alias("share"),
            "first_seen",
            "last_seen",
            F.col("field").isin(*BOND_FIELDS).alias("declared"),
        )
    )


def bond_days_due(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """List each market's days for the next refresh, numbered newest first, with response counts."""
    return list_days_to_fetch(
        read_dataset(spark, data_dir, "bond_records"),
        read_dataset(spark, data_dir, "bond_responses"),
        today,
    )


def decode_bond_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and summarize every landed bond response, including failed and malformed ones."""
    return summarize_responses(read_responses(spark, data_dir))


def order_bond_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the responses that contain securities in the order they are merged into history."""
    return sort_responses(read_responses(spark, data_dir))


def flatten_bond_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the responses to one row per record field, including undeclared fields."""
    return explode_response_fields(read_responses(spark, data_dir))


def bond_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the datasets and fields the service sends, how often and since when."""
    return profile_schema_drift(read_responses(spark, data_dir))
