"""Recession signals based on rising unemployment.

The indicator is the mean of an area's last 3 observations minus the mean of its last 12. Windows
are row-based, not calendar-based: a duplicated month counts twice, and gaps are not detected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from macrotide.functions.numbers import finite, rounded
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.series import (
    LONG_WINDOW_ROWS,
    SHORT_WINDOW_ROWS,
    find_first_crossings,
    rolling_mean,
    sahm_indicator,
)
from macrotide.sources.datasets import (
    LABOUR_MEASURES,
    SCHEMAS,
    dataset_path,
    read_dataset,
)
from macrotide.sources.landing import read_with_normalized_dates

# A rise of half a percentage point in the unemployment indicator signals a recession.
SIGNAL_THRESHOLD = 0.5

ROW_KEY = ("seq", "area_id", "date")


def build_area_series(
    labour: DataFrame, measures: Sequence[str] = ("u_rate",)
) -> OrderedGroups:
    """Build a time series per area, dropping null dates and setting non-finite measures to null."""
    valid_rows = labour.where(F.col("date").isNotNull())
    observations = valid_rows.select(
        *ROW_KEY, *[finite(F.col(name)).alias(name) for name in measures]
    )
    return OrderedGroups.measured(observations, ["area_id"], ["date", "seq"])


def _add_indicator(labour: DataFrame) -> OrderedGroups:
    def add_sahm_indicator(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("indicator", sahm_indicator(F.col("u_rate"), window))

    return build_area_series(labour).with_neighbours(
        add_sahm_indicator, before=LONG_WINDOW_ROWS - 1
    )


def compute_moving_averages(labour: DataFrame) -> DataFrame:
    """Compute the short and long moving averages, with one row per observation and ``measure``."""

    def add_rolling_means(df: DataFrame, window: WindowSpec) -> DataFrame:
        means = [
            F.struct(
                F.lit(name).alias("measure"),
                rolling_mean(F.col(name), window, SHORT_WINDOW_ROWS).alias("mean_3"),
                rolling_mean(F.col(name), window, LONG_WINDOW_ROWS).alias("mean_12"),
            )
            for name in LABOUR_MEASURES
        ]
        return df.withColumn("means", F.array(*means))

    area_series = build_area_series(labour, LABOUR_MEASURES).with_neighbours(
        add_rolling_means, before=LONG_WINDOW_ROWS - 1
    )
    unpivoted = area_series.rows().select(*ROW_KEY, F.inline("means"))
    return unpivoted.select("seq", "measure", "area_id", "date", "mean_3", "mean_12")


def compute_signal(labour: DataFrame, threshold: float = SIGNAL_THRESHOLD) -> DataFrame:
    """Replace each measure with its indicator and add the area's first recession date, if any."""

    def replace_with_indicators(df: DataFrame, window: WindowSpec) -> DataFrame:
        indicators = {
            name: sahm_indicator(F.col(name), window) for name in LABOUR_MEASURES
        }
        return df.withColumns(indicators)

    area_series = build_area_series(labour, LABOUR_MEASURES).with_neighbours(
        replace_with_indicators, before=LONG_WINDOW_ROWS - 1
    )
    start_date = F.min(F.when(F.col("u_rate") >= threshold, F.col("date")))
    signals = area_series.with_totals(recession_start=start_date).rows()
    return signals.select(*ROW_KEY, *LABOUR_MEASURES, "recession_start")


def compute_signal_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Run :func:`compute_signal` on a Parquet file or directory.

    A file without ``area_id`` is treated as a single series.
    """
    return compute_signal(
        read_with_normalized_dates(spark, [path], SCHEMAS["labour_force"])
    )


def find_threshold_crossings(
    labour: DataFrame, thresholds: Sequence[float] = (SIGNAL_THRESHOLD, 1.0)
) -> DataFrame:
    """Find when each area's indicator first reached each threshold, omitting any never reached."""
    area_series = _add_indicator(labour)
    crossings = find_first_crossings(
        area_series.rows(),
        "indicator",
        area_series.order,
        thresholds,
        by=area_series.keys,
    )
    return crossings.select("area_id", "threshold", "date", "indicator")


def find_episodes(labour: DataFrame, threshold: float = SIGNAL_THRESHOLD) -> DataFrame:
    """Find each area's runs of rows at or above ``threshold``; a lower or null indicator ends a run."""
    is_triggered = F.when(F.col("indicator") >= threshold, True)
    runs = _add_indicator(labour).number_runs(is_triggered, peek=["seq"])
    return runs.aggregate(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("row_count"),
        F.max("indicator").alias("peak"),
        F.min_by("date", F.struct(-F.col("indicator"), "date")).alias("peak_date"),
        F.bool_or(F.isnull("next_seq")).alias("ongoing"),
        per=[F.col("run_no").cast("int").alias("episode_no")],
    )


def find_signal_onsets(
    labour: DataFrame, threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Return the ``area_id`` and start ``date`` of each recession episode."""
    return find_episodes(labour, threshold).select(
        "area_id", F.col("start_date").alias("date")
    )


def compute_standard_sahm_rule(
    labour: DataFrame, threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Compare the short moving average of unemployment with its minimum over the prior 12 rows."""

    def add_mean_and_prior_low(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback = window.rowsBetween(-LONG_WINDOW_ROWS, -1)
        prior_low = F.when(
            F.count("mean_3").over(lookback) == LONG_WINDOW_ROWS,
            F.min("mean_3").over(lookback),
        )
        with_mean = df.withColumn(
            "mean_3", rolling_mean(F.col("u_rate"), window, SHORT_WINDOW_ROWS)
        )
        return with_mean.withColumn("prior_low", prior_low)

    gap = rounded(F.col("mean_3") - F.col("prior_low"))
    return (
        build_area_series(labour)
        .with_neighbours(
            add_mean_and_prior_low, before=LONG_WINDOW_ROWS + SHORT_WINDOW_ROWS - 1
        )
        .rows()
        .select(*ROW_KEY, "mean_3", "prior_low", gap.alias("gap"))
        .withColumn("triggered", F.coalesce(F.col("gap") >= threshold, F.lit(False)))
    )


def recession_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labour measure's short-minus-long average and each area's first signal date."""
    return compute_signal_from_file(spark, dataset_path(data_dir, "labour_force"))


def labour_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-row and 12-row moving averages of every labour measure per area."""
    return compute_moving_averages(read_dataset(spark, data_dir, "labour_force"))


def first_recession_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each area's indicator first reached the recession threshold and a stricter one."""
    return find_threshold_crossings(read_dataset(spark, data_dir, "labour_force"))


def recession_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each period in which an area's recession signal was active, with its length and peak."""
    return find_episodes(read_dataset(spark, data_dir, "labour_force"))


def classic_sahm_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard Sahm rule: three-month mean unemployment versus its prior 12-month low."""
    return compute_standard_sahm_rule(read_dataset(spark, data_dir, "labour_force"))
