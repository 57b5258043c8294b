"""Monthly economic indicators at state and national level."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import truncate_to_month
from macrotide.functions.numbers import is_finite, is_positive, percent_change, rounded
from macrotide.operators.dedup import dedup_last
from macrotide.operators.joins import join_lookup
from macrotide.operators.series import sahm_indicator
from macrotide.plans.labour.recession import SIGNAL_THRESHOLD
from macrotide.plans.prices.inflation import ratio_to_lagged, add_month_numbers
from macrotide.plans.prices.observations import (
    SERIES_KEY,
    compute_monthly_means,
    dedup_lookup,
)
from macrotide.sources.datasets import read_dataset


def get_area_headcounts(labour: DataFrame) -> DataFrame:
    """Keep the latest record per area and month, then drop those with invalid headcounts."""
    with_month = labour.where(F.col("date").isNotNull()).withColumn(
        "month", truncate_to_month(F.col("date"))
    )
    latest = dedup_last(with_month, ["area_id", "month"])
    return latest.where(is_positive(F.col("lf")) & is_finite(F.col("lf_unemployed")))


def compute_pooled_rates(headcounts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the labour-force-weighted ``u_rate`` and the number of ``areas`` per group."""
    rate = 100 * F.sum("lf_unemployed") / F.sum("lf")
    return headcounts.groupBy(*group_cols).agg(
        F.count("*").alias("areas"), rate.alias("u_rate")
    )


def compute_national_signal(
    labour: DataFrame, threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Compute the national recession indicator and the first month it reached ``threshold``.

    Areas are aggregated first, so the unpartitioned window processes only one row per month.
    """
    month_window = Window.orderBy("month")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    triggered_month = F.when(F.col("indicator") >= threshold, F.col("month"))
    return (
        compute_pooled_rates(get_area_headcounts(labour), "month")
        .withColumn("indicator", sahm_indicator(F.col("u_rate"), month_window))
        .withColumn("u_rate", rounded(F.col("u_rate")))
        .withColumn("recession_start", F.min(triggered_month).over(unbounded_window))
    )


def compute_state_inflation(price_feed: DataFrame, premises: DataFrame) -> DataFrame:
    """Compute year-on-year inflation per state and month, using series priced in both periods."""
    log_ratio = F.log(ratio_to_lagged("mean_price", 12, *SERIES_KEY)).alias("log_ratio")
    ratios = add_month_numbers(compute_monthly_means(price_feed)).select(
        "premise_code", "month", log_ratio
    )
    state_lookup = dedup_lookup(premises, "premise_code", "state").dropna()
    with_state = join_lookup(
        ratios.dropna(), state_lookup, ["premise_code"], "inner", sized_on=price_feed
    )
    return with_state.groupBy("state", "month").agg(
        F.count("*").alias("matched"),
        percent_change(F.exp(F.avg("log_ratio"))).alias("inflation_pct"),
    )


def build_state_overview(
    labour: DataFrame, price_feed: DataFrame, premises: DataFrame
) -> DataFrame:
    """Full outer join monthly state unemployment and inflation, adding their sum (misery index)."""
    headcounts = get_area_headcounts(labour).where(F.col("state").isNotNull())
    joined = compute_pooled_rates(headcounts, "state", "month").join(
        compute_state_inflation(price_feed, premises), ["state", "month"], "full"
    )
    return joined.select(
        "state",
        "month",
        F.coalesce("areas", F.lit(0)).alias("areas"),
        rounded(F.col("u_rate")).alias("u_rate"),
        F.coalesce("matched", F.lit(0)).alias("matched"),
        rounded(F.col("inflation_pct")).alias("inflation_pct"),
        rounded(F.col("u_rate") + F.col("inflation_pct")).alias("misery"),
    )


def national_recession_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national monthly unemployment rate, recession indicator and first signal month."""
    return compute_national_signal(read_dataset(spark, data_dir, "labour_force"))


def state_monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly unemployment rate, retail inflation and misery index."""
    return build_state_overview(
        read_dataset(spark, data_dir, "labour_force"),
        read_dataset(spark, data_dir, "price_feed"),
        read_dataset(spark, data_dir, "premise_lookup"),
    )
