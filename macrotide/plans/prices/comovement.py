"""Pairwise correlation of item price changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.numbers import rounded
from macrotide.models.correlation import correlate_series
from macrotide.plans.prices.inflation import ratio_to_lagged, add_month_numbers
from macrotide.plans.prices.observations import compute_monthly_medians
from macrotide.sources.datasets import read_dataset


def compute_change_correlations(medians: DataFrame, min_months: int = 12) -> DataFrame:
    """Correlate monthly log price changes for item pairs with at least ``min_months`` in common.

    The output size is quadratic in the number of items, but independent of the number of premises
    or observations.
    """
    log_change = rounded(F.log(ratio_to_lagged("median_price", 1, "item_code")), 12)
    changes = add_month_numbers(medians).select(
        "item_code", "month_no", log_change.alias("change")
    )
    correlations = correlate_series(
        changes.dropna(), "item_code", "month_no", "change", min_months
    )
    return correlations.select(
        F.col("a").alias("item_a"),
        F.col("b").alias("item_b"),
        F.col("n").alias("months"),
        rounded(F.col("r")).alias("r"),
    )


def item_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of month-on-month price changes for each pair of items."""
    return compute_change_correlations(
        compute_monthly_medians(read_dataset(spark, data_dir, "price_feed"))
    )
