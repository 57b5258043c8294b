"""Monthly item price forecasts, evaluated on a holdout period."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.dates import months_since_epoch
from macrotide.models.forecasting import (
    tune_smoothing_params,
    fit_forecast_line,
    least_squares_slope,
)
from macrotide.plans.prices.observations import compute_monthly_medians
from macrotide.scratch import materialize
from macrotide.sources.datasets import read_dataset

log = logging.getLogger(__name__)

HOLDOUT_START_MONTH = date(2025, 1, 1)


def generate_forecasts(
    medians: DataFrame,
    start_month: date = HOLDOUT_START_MONTH,
    horizon: int = 5,
    min_months: int = 12,
) -> DataFrame:
    """Forecast ``horizon`` months starting at ``start_month``, training only on earlier months.

    Smoothing is applied to log prices, so forecasts are positive. Each row also includes the
    ``actual`` price, if available, and the ``last_known`` price as a naive baseline.
    """
    start = F.lit(start_month)
    period = (months_since_epoch(F.col("month")) - months_since_epoch(start)).alias(
        "period"
    )
    price = F.col("median_price")
    training_point = F.when(period < 0, F.struct(period, F.log(price).alias("value")))
    item_series = medians.groupBy("item_code").agg(
        F.sort_array(F.collect_list(training_point)).alias("points"),
        F.max_by(price, F.when(period < 0, period)).alias("last_known"),
        F.array(
            *[F.max(F.when(period == step, price)) for step in range(horizon)]
        ).alias("later"),
    )
    item_series = materialize(item_series.where(F.size("points") >= min_months))

    smoothing = tune_smoothing_params(
        item_series, origins=[-horizon, -2 * horizon], horizon=horizon
    )
    log.info("forecasting item prices with %s", smoothing)
    fitted = item_series.withColumn(
        "line",
        fit_forecast_line(
            F.col("points"), least_squares_slope(F.col("points")), smoothing
        ),
    )
    return fitted.select("*", F.posexplode("later").alias("ahead", "actual")).select(
        "item_code",
        F.add_months(start, "ahead").alias("month"),
        "actual",
        "last_known",
        F.exp(F.col("line.intercept") + F.col("line.drift") * F.col("ahead")).alias(
            "forecast"
        ),
    )


def compute_holdout_errors(forecasts: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the mean absolute log error of the forecast and of the ``last_known`` baseline."""

    def mean_abs_log_error(name: str) -> Column:
        return F.avg(F.abs(F.log(F.col(name) / F.col("actual")))).alias(f"{name}_error")

    holdout_count = F.count("actual").alias("tested")
    return forecasts.groupBy(*group_keys).agg(
        holdout_count, mean_abs_log_error("forecast"), mean_abs_log_error("last_known")
    )


def forecast_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item's price over a five-month horizon and log the holdout error."""
    forecasts = generate_forecasts(
        compute_monthly_medians(read_dataset(spark, data_dir, "price_feed"))
    )
    log.info(
        "held-out error of the price forecasts: %s",
        compute_holdout_errors(forecasts).first(),
    )
    return forecasts


def price_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast error and the ``last_known`` baseline error for each holdout month."""
    forecasts = generate_forecasts(
        compute_monthly_medians(read_dataset(spark, data_dir, "price_feed"))
    )
    return compute_holdout_errors(forecasts, "month")
