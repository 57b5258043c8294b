"""Unemployment trend and seasonality. One row per month bounds each area's partition size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import months_since_epoch, truncate_to_month
from macrotide.functions.numbers import is_finite, rounded
from macrotide.models.smoothing import hodrick_prescott_filter
from macrotide.operators.dedup import dedup_last
from macrotide.sources.datasets import read_dataset

# Standard Hodrick-Prescott smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_HP_LAMBDA = 129_600


def get_monthly_rates(labour: DataFrame) -> DataFrame:
    """Return the latest finite ``u_rate`` per area and calendar month."""
    valid_rows = labour.where(F.col("date").isNotNull() & is_finite(F.col("u_rate")))
    monthly_rates = valid_rows.select(
        "area_id", truncate_to_month(F.col("date")).alias("month"), "seq", "u_rate"
    )
    return dedup_last(monthly_rates, ["area_id", "month"]).drop("seq")


def apply_seasonal_adjustment(rates: DataFrame) -> DataFrame:
    """Apply classical additive decomposition: a centred 2x12 moving average and monthly effects.

    The trend requires a complete 13-month window, and the seasonal component requires an effect
    for all 12 calendar months.
    """
    area_window = Window.partitionBy("area_id")
    rate = F.col("u_rate")
    outer_window, inner_window = (
        area_window.orderBy("month_no").rangeBetween(-radius, radius)
        for radius in (6, 5)
    )
    centred_mean = (
        F.sum(rate).over(outer_window) + F.sum(rate).over(inner_window)
    ) / 24

    def seasonal_effect(month: int) -> Column:
        return F.avg(F.when(F.month("month") == month, rate - F.col("trend"))).over(
            area_window
        )

    mean_effect = sum(F.col("effects")[i] for i in range(12)) / 12
    return (
        rates.withColumn("month_no", months_since_epoch(F.col("month")))
        .withColumn(
            "trend", F.when(F.count(rate).over(outer_window) == 13, centred_mean)
        )
        .withColumn(
            "effects", F.array(*[seasonal_effect(month) for month in range(1, 13)])
        )
        .withColumn(
            "seasonal", rounded(F.element_at("effects", F.month("month")) - mean_effect)
        )
        .withColumn("adjusted", rate - F.col("seasonal"))
        .drop("month_no", "effects")
    )


def labour_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's unemployment trend, seasonal component and seasonally adjusted rate."""
    return apply_seasonal_adjustment(
        get_monthly_rates(read_dataset(spark, data_dir, "labour_force"))
    )


def unemployment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's long-run unemployment trend as a baseline for measuring downturns."""
    rates = get_monthly_rates(read_dataset(spark, data_dir, "labour_force"))
    return hodrick_prescott_filter(
        rates, "u_rate", "month", ["area_id"], MONTHLY_HP_LAMBDA
    )
