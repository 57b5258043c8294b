"""Yield curves: a market's yields across tenures on one day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.functions.maturity import tenure_years
from macrotide.functions.numbers import rounded
from macrotide.models.factors import compute_principal_components
from macrotide.operators.dedup import dedup_last
from macrotide.operators.joins import aligned_difference
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.rows import filter_by_values
from macrotide.plans.bonds.records import (
    HISTORY_KEY,
    get_priced_records,
    get_latest_quotes,
)
from macrotide.sources.datasets import ISSUES, SECURITIES, TRADE_MEASURES, read_dataset

CURVE_KEY = (*HISTORY_KEY, "trading_date")
BENCHMARK_TENURE_YEARS = (3, 5, 7, 10)

# Monthly decay rate from Diebold and Li (2006); the curvature loading peaks at about 30 months.
_NELSON_SIEGEL_DECAY = 0.0609


def pivot_yield_curves(
    records_df: DataFrame, years: Sequence[int] = BENCHMARK_TENURE_YEARS
) -> DataFrame:
    """Pivot to one row per curve, with each tenure's quoted yield as ``y3``, ``y5`` and so on.

    A single aggregation both selects each tenure's latest record and pivots it.
    """
    tenures = {f"y{num_years}": f"{num_years}Y" for num_years in years}
    priced_df = get_priced_records(
        records_df.where(F.col("tenure").isin(*tenures.values()))
    )
    return priced_df.groupBy(*CURVE_KEY).agg(
        *[
            F.max_by(
                "tra_yie_close", F.when(F.col("tenure") == tenure, F.col("seq"))
            ).alias(name)
            for name, tenure in tenures.items()
        ]
    )


def add_curve_slope(curves_df: DataFrame) -> DataFrame:
    """Add ``slope``, the 10-year minus the 3-year yield, and an ``inverted`` flag."""
    slope_df = curves_df.withColumn("slope", rounded(F.col("y10") - F.col("y3")))
    return slope_df.withColumn("inverted", F.col("slope") < 0)


def find_inversions(records_df: DataFrame) -> DataFrame:
    """Find runs of days with an inverted curve, skipping days where either yield is missing."""
    slope_df = add_curve_slope(pivot_yield_curves(records_df, (3, 10))).where(
        F.col("slope").isNotNull()
    )
    is_inverted = F.col("inverted")
    histories = OrderedGroups.bounded(slope_df, HISTORY_KEY, ["trading_date"])
    runs = histories.number_runs(is_inverted).where(is_inverted)
    return runs.aggregate(
        F.min("trading_date").alias("start_date"),
        F.max("trading_date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        F.min("slope").alias("min_slope"),
        F.min(F.struct("slope", "trading_date"))["trading_date"].alias("trough_date"),
        per=["run_no"],
    ).drop("run_no")


def fit_nelson_siegel(records_df: DataFrame, min_quotes: int = 4) -> DataFrame:
    """Fit ``level + slope * s + curvature * (s - e)`` to each curve by least squares.

    Here ``e = exp(-x)`` and ``s = (1 - e) / x``, with ``x`` the decay times the tenure in months.
    At long tenures the two loadings are nearly collinear, so the fit regresses on the better
    conditioned ``s`` and ``e`` and converts the coefficients. A curve has at most 99 quotes.
    """
    x = _NELSON_SIEGEL_DECAY * 12 * tenure_years(F.col("tenure"))
    loadings_df = get_latest_quotes(
        records_df.where(F.col("tenure").rlike(r"\A[1-9][0-9]?Y\z"))
    ).select(
        *CURVE_KEY,
        "tenure",
        F.col("tra_yie_close").alias("y"),
        (-F.expm1(-x) / x).alias("s"),
        F.exp(-x).alias("e"),
    )
    curve_window = Window.partitionBy(*CURVE_KEY)
    covariance_pairs = ("ss", "se", "ee", "sy", "ey")
    moments_df = loadings_df.withColumns(
        {
            "quotes": F.count("*").over(curve_window),
            **{f"mean_{name}": F.avg(name).over(curve_window) for name in "sey"},
            **{
                pair: F.covar_pop(*pair).over(curve_window) for pair in covariance_pairs
            },
        }
    ).where(F.col("quotes") >= min_quotes)

    ss, se, ee, sy, ey = map(F.col, covariance_pairs)
    determinant = ss * ee - se * se
    beta_s = F.try_divide(sy * ee - ey * se, determinant)
    beta_e = F.try_divide(ey * ss - sy * se, determinant)
    level = F.col("mean_y") - beta_s * F.col("mean_s") - beta_e * F.col("mean_e")
    return moments_df.select(
        *CURVE_KEY,
        "tenure",
        F.col("y").alias("tra_yie_close"),
        (level + beta_s * F.col("s") + beta_e * F.col("e")).alias("fitted"),
        level.alias("level"),
        (beta_s + beta_e).alias("slope"),
        (-beta_e).alias("curvature"),
    )


def compute_curve_factors(
    records_df: DataFrame, num_components: int = 3, min_days: int = 10
) -> DataFrame:
    """Run PCA on each market's government yields, using days with all benchmark tenures quoted."""
    yield_cols = [f"y{years}" for years in BENCHMARK_TENURE_YEARS]
    complete_df = pivot_yield_curves(
        filter_by_values(records_df, dataset=SECURITIES)
    ).dropna(subset=yield_cols)
    factors_df = compute_principal_components(
        complete_df, yield_cols, ["market_id"], num_components, min_days
    )
    return factors_df.select(
        "market_id",
        "component",
        F.col("n").alias("days"),
        rounded(F.col("variance")).alias("variance"),
        rounded(F.col("share")).alias("share"),
        *[
            F.col("weights")[i].alias(f"w{years}")
            for i, years in enumerate(BENCHMARK_TENURE_YEARS)
        ],
    )


def compute_spreads(records_df: DataFrame) -> DataFrame:
    """Compute issues minus securities for each trade measure, and which ``sides`` were quoted."""
    join_keys = ["market_id", "tenure", "trading_date"]
    # Deduplicate each side on the join keys so that the join needs no additional shuffle.
    issues_df, securities_df = (
        dedup_last(
            get_priced_records(filter_by_values(records_df, dataset=dataset)), join_keys
        )
        for dataset in (ISSUES, SECURITIES)
    )
    spreads_df = aligned_difference(issues_df, securities_df, join_keys, TRADE_MEASURES)
    sides = (
        F.when(~F.col("in_right"), "issues")
        .when(~F.col("in_left"), "securities")
        .otherwise("both")
    )
    return spreads_df.select(
        *join_keys,
        sides.alias("sides"),
        *[rounded(F.col(name)).alias(name) for name in TRADE_MEASURES],
    )


def yield_curve_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily 3-, 5-, 7- and 10-year yields with the curve's slope and inversion flag."""
    records_df = read_dataset(spark, data_dir, "bond_records")
    return add_curve_slope(
        pivot_yield_curves(records_df.where(F.col("dataset").isin(ISSUES, SECURITIES)))
    )


def yield_inversion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which 10-year yields stayed below 3-year yields."""
    return find_inversions(read_dataset(spark, data_dir, "bond_records"))


def yield_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's Nelson-Siegel level, slope, curvature and fitted yields."""
    return fit_nelson_siegel(read_dataset(spark, data_dir, "bond_records"))


def yield_curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first three principal components of each market's government yield curve."""
    return compute_curve_factors(read_dataset(spark, data_dir, "bond_records"))


def issue_security_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report investment issues minus government securities, joined on market, tenure and day."""
    return compute_spreads(read_dataset(spark, data_dir, "bond_records"))
