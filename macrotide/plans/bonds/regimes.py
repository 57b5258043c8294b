"""Regime detection: classify each market's history into calm, stressed and recovering periods."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from macrotide.functions.numbers import rounded
from macrotide.operators.ordering import OrderedGroups
from macrotide.plans.bonds.records import SERIES_KEY, get_latest_quotes
from macrotide.sources.datasets import read_dataset

# Yields are published in increments of 0.01 points, so the typical deviation is floored at that.
_MIN_TYPICAL_DEVIATION = 0.01

# Every few days some series jumps, e.g. when its benchmark bond is replaced. Idiosyncratic moves
# are therefore normalized by this quantile rather than by their median.
_IDIOSYNCRATIC_MOVE_BASELINE = 0.9


def compute_daily_stress(
    quotes: DataFrame,
    long_lookback_days: int = 30,
    short_lookback_days: int = 4,
    smoothing_days: int = 3,
) -> DataFrame:
    """Compute a stress score for each market and trading day, where 1 is a typical day.

    The score has two components. The market-wide move (``broad``) is the mean absolute deviation of
    the market's yields from their trailing averages over ``long_lookback_days``. The idiosyncratic
    move (``lone``) is a series' deviation from its trailing average over ``short_lookback_days``,
    net of the market median, as a multiple of its typical value for that series. Series of the same
    tenure corroborate each other, so their idiosyncratic moves are summed, and the market takes the
    largest sum. ``stress`` is the greater of the two components, each smoothed over
    ``smoothing_days`` trading days and divided by its baseline. ``shift`` is the signed market-wide
    move.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    market_window = Window.partitionBy("market_id")

    def compute_deviation(lookback_days: int) -> Column:
        lookback_window = series_window.orderBy(
            F.unix_date("trading_date")
        ).rangeBetween(-lookback_days, -1)
        return F.col("tra_yie_close") - F.avg("tra_yie_close").over(lookback_window)

    def compute_baseline(
        column: str, window: WindowSpec, min_value: float, quantile: float = 0.5
    ) -> Column:
        return F.greatest(F.percentile(column, quantile).over(window), F.lit(min_value))

    market_day_key = ("market_id", "trading_date")
    median_move = F.median("recent").over(Window.partitionBy(*market_day_key))
    daily_moves = (
        quotes.withColumns(
            {
                "shift": compute_deviation(long_lookback_days),
                "recent": compute_deviation(short_lookback_days),
            }
        )
        .withColumn("own", F.abs(F.col("recent") - median_move))
        .withColumn(
            "lone",
            F.col("own")
            / compute_baseline("own", series_window, _MIN_TYPICAL_DEVIATION),
        )
        .withColumn(
            "lone", F.sum("lone").over(Window.partitionBy(*market_day_key, "tenure"))
        )
        .groupBy(*market_day_key)
        .agg(
            F.avg("shift").alias("shift"),
            F.avg(F.abs("shift")).alias("broad"),
            F.max("lone").alias("lone"),
        )
    )
    # From here on there is one row per market and trading day.
    smoothing_window = market_window.orderBy("trading_date").rowsBetween(
        1 - smoothing_days, 0
    )
    stress = F.greatest(
        F.avg("broad").over(smoothing_window)
        / compute_baseline("broad", market_window, _MIN_TYPICAL_DEVIATION),
        F.avg("lone").over(smoothing_window)
        / compute_baseline("lone", market_window, 1.0, _IDIOSYNCRATIC_MOVE_BASELINE),
    )
    return daily_moves.select(
        "market_id", "trading_date", "shift", rounded(stress).alias("stress")
    )


def classify_regimes(
    daily_stress: DataFrame,
    stress_threshold: float = 3.0,
    recovery_threshold: float = 2.0,
    cooldown_days: int = 10,
) -> DataFrame:
    """Segment each market's :func:`compute_daily_stress` output into periods of one ``regime``.

    A market becomes stressed when its stress reaches ``stress_threshold``. It is recovering once
    stress falls to ``recovery_threshold``, and calm again after staying at or below that level for
    ``cooldown_days`` trading days. The gap between the thresholds (hysteresis) prevents flapping.
    """
    stress = F.col("stress")
    market_window = Window.partitionBy("market_id").orderBy("trading_date")
    recent_peak = F.max(stress).over(market_window.rowsBetween(1 - cooldown_days, 0))

    def is_still_elevated(metric: Column) -> Column:
        transition = F.when(stress >= stress_threshold, True).when(
            metric <= recovery_threshold, False
        )
        return F.last(transition, ignorenulls=True).over(market_window)

    regime = (
        F.when(is_still_elevated(stress), "stressed")
        .when(is_still_elevated(F.col("recent_peak")), "recovering")
        .otherwise("calm")
    )
    daily_regimes = daily_stress.withColumn("recent_peak", recent_peak).withColumn(
        "regime", regime
    )
    market_groups = OrderedGroups.bounded(
        daily_regimes, ["market_id"], ["trading_date"]
    )
    peak_sort_key = F.when(stress.isNotNull(), F.struct(-stress, "trading_date"))
    return market_groups.number_runs(F.col("regime")).aggregate(
        F.min("trading_date").alias("start_date"),
        F.max("trading_date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        rounded(F.avg("shift")).alias("mean_shift"),
        F.max(stress).alias("peak_stress"),
        F.min_by("trading_date", peak_sort_key).alias("peak_date"),
        per=[F.col("run_no").cast("int").alias("period_no"), "regime"],
    )


def detect_yield_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's calm, stressed and recovering periods for unsupervised anomaly detection."""
    return classify_regimes(
        compute_daily_stress(
            get_latest_quotes(read_dataset(spark, data_dir, "bond_records"))
        )
    )
