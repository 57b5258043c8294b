"""Exponential smoothing with drift, for many short series with gaps.

A series is one row with ``points``: an array of (``period``, ``value``) in period order. The model
is the one behind the theta method (Hyndman and Billah, 2003): a smoothed level that drifts by a
fraction of the series' least-squares slope.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SmoothingParams(NamedTuple):
    """The smoothing ``weight`` of the latest value, and the fraction of the slope used as drift."""

    weight: float | Column = 0.8
    drift_share: float | Column = 0.5


_SMOOTHING_GRID = [
    SmoothingParams(*pair) for pair in product((0.6, 0.7, 0.8, 0.9), (0.25, 0.5, 0.75))
]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def least_squares_slope(points: Column) -> Column:
    """Return the least-squares slope of value on period; 0 for fewer than two points."""
    n = F.size(points)
    sum_x = _array_sum(points["period"])
    sum_xy = _array_sum(
        F.transform(points, lambda point: point["period"] * point["value"])
    )
    sum_xx = _array_sum(F.transform(points, lambda point: F.pow(point["period"], 2)))
    slope = F.try_divide(
        n * sum_xy - sum_x * _array_sum(points["value"]), n * sum_xx - sum_x * sum_x
    )
    return F.coalesce(slope, F.lit(0.0))


def fit_forecast_line(points: Column, slope: Column, params: SmoothingParams) -> Column:
    """Fit the line that forecasts any period as ``intercept + drift * period``."""
    drift = params.drift_share * slope

    def update_level(level: Column, point: Column) -> Column:
        detrended = point["value"] - drift * point["period"]
        return F.coalesce(level + params.weight * (detrended - level), detrended)

    intercept = F.aggregate(points, F.lit(None).cast("double"), update_level)
    return F.struct(intercept.alias("intercept"), drift.alias("drift"))


def tune_smoothing_params(
    series_df: DataFrame, origins: Sequence[int], horizon: int
) -> SmoothingParams:
    """Grid-search for the parameters with the lowest total absolute error in backtests from ``origins``.

    One parameter set for all series is far more stable than one per series of a few dozen points.
    """
    origin = F.col("origin")
    candidates = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in candidate._asdict().items()]
        )
        for candidate in _SMOOTHING_GRID
    ]
    backtests_df = (
        series_df.withColumn("origin", F.explode(F.lit(list(origins))))
        .select(
            F.filter("points", lambda point: point["period"] < origin).alias("past"),
            F.filter(
                "points",
                lambda point: (point["period"] - origin).between(0, horizon - 1),
            ).alias("ahead"),
        )
        .withColumn("slope", least_squares_slope(F.col("past")))
        .select("*", F.inline(F.array(*candidates)))
    )
    forecast_line = fit_forecast_line(
        F.col("past"),
        F.col("slope"),
        SmoothingParams(*map(F.col, SmoothingParams._fields)),
    )
    abs_errors = F.transform(
        "ahead",
        lambda point: F.abs(
            F.col("intercept") + F.col("drift") * point["period"] - point["value"]
        ),
    )
    best = (
        backtests_df.select("*", F.inline(F.array(forecast_line)))
        .groupBy(*SmoothingParams._fields)
        .agg(F.round(F.sum(_array_sum(abs_errors)), 9).alias("error"))
        .orderBy("error", *SmoothingParams._fields)
        .first()
    )
    return (
        SmoothingParams(best.weight, best.drift_share)
        if best and best.error
        else SmoothingParams()
    )
