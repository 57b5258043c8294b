"""Moving averages and threshold signals on ordered series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macrotide.functions.numbers import rounded
from macrotide.operators.dedup import top_n_per_key

SHORT_WINDOW_ROWS = 3
LONG_WINDOW_ROWS = 12


def rolling_mean(value: Column, window: WindowSpec, num_rows: int) -> Column:
    """Return the mean of the ``num_rows`` rows ending at this one; null unless all have a value."""
    frame = window.rowsBetween(1 - num_rows, 0)
    return F.when(
        F.count(value).over(frame) == num_rows, F.sum(value).over(frame) / num_rows
    )


def sahm_indicator(
    value: Column,
    window: WindowSpec,
    short_rows: int = SHORT_WINDOW_ROWS,
    long_rows: int = LONG_WINDOW_ROWS,
) -> Column:
    """Return the short moving average minus the long one, measuring the rise above trend."""
    return rounded(
        rolling_mean(value, window, short_rows) - rolling_mean(value, window, long_rows)
    )


def find_first_crossings(
    df: DataFrame,
    column: str,
    order: Sequence[str],
    thresholds: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's first row at or above each ``threshold``, if any."""
    threshold_col = F.explode(
        F.array(*[F.lit(float(threshold)) for threshold in thresholds])
    )
    meets_threshold = (F.col(column) >= F.col("threshold")) & ~F.isnan(column)
    candidates_df = df.withColumn("threshold", threshold_col).where(meets_threshold)
    return top_n_per_key(candidates_df, [*by, "threshold"], order).drop("place")


def add_rolling_min_max(
    df: DataFrame, column: str, day_column: str, days: int, by: Sequence[str]
) -> DataFrame:
    """Add the rolling ``low`` and ``high`` over the ``days`` days ending on each row's day.

    A series must have at most one row per day. A sliding window would rescan the whole frame for
    every row. Splitting time into blocks of ``days`` makes each frame a suffix of one block plus a
    prefix of the next, so two cumulative min/max passes suffice for any frame length.
    """
    value, copy_flag = F.col(column), F.col("_lent")
    blocks_df = df.withColumn("_lent", F.explode(F.lit([0, 1]))).withColumns(
        {
            "_block": F.floor(F.col(day_column) / days) + copy_flag,
            "_offset": F.pmod(day_column, F.lit(days)),
        }
    )
    block_window = Window.partitionBy(*by, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix = block_window.orderBy("_offset")
    suffix = block_window.orderBy(F.desc("_offset"), copy_flag)
    block_value = F.when(copy_flag == 0, value)
    prev_block_value = F.when(copy_flag == 1, value)
    min_max = {
        "low": F.least(
            F.min(block_value).over(prefix), F.min(prev_block_value).over(suffix)
        ),
        "high": F.greatest(
            F.max(block_value).over(prefix), F.max(prev_block_value).over(suffix)
        ),
    }
    return (
        blocks_df.withColumns(min_max)
        .where(copy_flag == 0)
        .drop("_lent", "_block", "_offset")
    )


def aggregate_series_by_group(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    """Return line chart points: the mean ``value`` and count ``n`` of ``y`` per group and ``x``."""
    non_null_df = df.dropna(subset=[*by, x, y])
    return non_null_df.groupBy(*by, x).agg(
        F.avg(y).alias("value"), F.count("*").alias("n")
    )
