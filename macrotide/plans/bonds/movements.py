"""Yield changes over time. ``quotes_df`` is the output of :func:`.records.get_latest_quotes`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from macrotide.functions.dates import truncate_to_month
from macrotide.functions.numbers import rounded
from macrotide.models.bootstrap import bootstrap_mean
from macrotide.operators.rows import filter_by_values
from macrotide.operators.series import add_rolling_min_max
from macrotide.plans.bonds.records import (
    QUOTE_KEY,
    SERIES_KEY,
    get_priced_records,
    get_latest_quotes,
    get_quotes_by_series,
)
from macrotide.sources.datasets import ISSUES, read_dataset


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("day_no")


def add_previous_quote(quotes_df: DataFrame) -> DataFrame:
    """Add ``day_no``, the series' ``previous_date`` and the ``change`` in yield since then."""
    close = F.col("tra_yie_close")
    return quotes_df.withColumn("day_no", F.unix_date("trading_date")).withColumns(
        {
            "previous_date": F.lag("trading_date").over(_series_window()),
            "change": close - F.lag(close).over(_series_window()),
        }
    )


def detect_yield_shocks(
    quotes_df: DataFrame, min_move: float = 0.25, days: int = 7
) -> DataFrame:
    """Find moves of at least ``min_move`` points within ``days``, with mean yields before and after."""
    window_stats = {}
    for side, bounds in (("before", (-days, -1)), ("after", (1, days))):
        frame = _series_window().rangeBetween(*bounds)
        window_stats[f"quotes_{side}"] = F.count("*").over(frame).cast("int")
        window_stats[f"mean_{side}"] = F.avg("tra_yie_close").over(frame)
    within_max_gap = F.datediff("trading_date", "previous_date") <= days
    return (
        add_previous_quote(quotes_df)
        .withColumns({"move": rounded(F.col("change")), **window_stats})
        .where(within_max_gap & (F.abs("move") >= min_move))
        .select(*QUOTE_KEY, "move", *window_stats)
    )


def compute_volatility(
    quotes_df: DataFrame, num_changes: int = 20, year_days: int = 365
) -> DataFrame:
    """Compute the standard deviation of the last ``num_changes`` moves and the one-year range."""
    frame = _series_window().rowsBetween(1 - num_changes, 0)
    rolling_stddev = rounded(F.stddev_samp("change").over(frame))
    volatility_df = add_previous_quote(quotes_df).withColumn(
        "volatility",
        F.when(F.row_number().over(_series_window()) > num_changes, rolling_stddev),
    )
    return add_rolling_min_max(
        volatility_df, "tra_yie_close", "day_no", year_days, SERIES_KEY
    ).select(
        *QUOTE_KEY,
        "volatility",
        F.col("low").alias("year_low"),
        F.col("high").alias("year_high"),
    )


def build_monthly_bars(quotes_df: DataFrame) -> DataFrame:
    """Compute each series' first, last, lowest, highest and volume-weighted yield per month."""

    def null_if_zero(name: str) -> Column:
        return F.when(F.col(name) != 0, F.col(name))

    close = F.col("tra_yie_close")
    volume = F.when(F.col("tot_vol") > 0, F.col("tot_vol"))
    return quotes_df.groupBy(
        *SERIES_KEY, truncate_to_month(F.col("trading_date")).alias("month")
    ).agg(
        F.count("*").cast("int").alias("quotes"),
        F.min_by(close, "trading_date").alias("first_close"),
        F.max_by(close, "trading_date").alias("last_close"),
        F.min(null_if_zero("tra_yie_low")).alias("low"),
        F.max(null_if_zero("tra_yie_high")).alias("high"),
        F.coalesce(F.sum(volume), F.lit(0.0)).alias("volume"),
        (F.sum(close * volume) / F.sum(volume)).alias("weighted_close"),
    )


def bootstrap_mean_yields(records_df: DataFrame) -> DataFrame:
    """Compute the mean issue yield per tenure and month across markets, with a bootstrap CI."""
    priced_df = get_priced_records(filter_by_values(records_df, dataset=ISSUES))
    monthly_df = priced_df.withColumn("month", truncate_to_month(F.col("trading_date")))
    return bootstrap_mean(
        monthly_df, "tra_yie_close", ["tenure", "month"]
    ).withColumnsRenamed({"mean": "mean_close", "low": "band_low", "high": "band_high"})


def yield_shock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each yield shock with statistics for the week before and the week after."""
    return detect_yield_shocks(
        get_quotes_by_series(read_dataset(spark, data_dir, "bond_records"))
    )


def rolling_yield_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each yield series' rolling volatility and one-year high and low."""
    return compute_volatility(
        get_quotes_by_series(read_dataset(spark, data_dir, "bond_records"))
    )


def monthly_yield_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quotes resampled to monthly bars with a volume-weighted yield."""
    return build_monthly_bars(
        get_latest_quotes(read_dataset(spark, data_dir, "bond_records"))
    )


def yield_series_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a 95% confidence interval for each tenure's monthly mean closing yield."""
    return bootstrap_mean_yields(read_dataset(spark, data_dir, "bond_records"))
