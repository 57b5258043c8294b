"""Bond yield outlook: holding returns, rebound against a base year and recession lead times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import truncate_to_quarter
from macrotide.functions.maturity import tenure_years
from macrotide.functions.numbers import rounded
from macrotide.functions.text import parse_number
from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.slicing import cumulative_frame
from macrotide.plans.bonds.curves import find_inversions
from macrotide.plans.bonds.records import (
    HISTORY_KEY,
    QUOTE_KEY,
    SERIES_KEY,
    get_latest_quotes,
)
from macrotide.plans.labour.recession import find_signal_onsets
from macrotide.scratch import materialize
from macrotide.sources.datasets import read_dataset

_DAYS_PER_YEAR = 365


def compute_holding_returns(records: DataFrame) -> DataFrame:
    """Compute the returns from rolling into a new par bond of the same tenure at every quote.

    ``factor`` is the interest accrued since the series' previous quote plus the current price of
    the bond bought at that quote. ``growth`` is the cumulative product of ``factor``, and
    ``peak_share`` is ``growth`` as a fraction of its running maximum.
    """
    has_valid_tenure = F.col("tenure").rlike(r"\A[0-9]{1,4}[YM]\z")
    quotes = get_latest_quotes(
        records.where(has_valid_tenure & (parse_number(F.col("tra_yie_close")) > -100))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("trading_date")
    years = tenure_years(F.col("tenure")) / F.when(
        F.col("tenure").endswith("M"), 12
    ).otherwise(1)
    rate = F.col("tra_yie_close") / 100
    coupon = F.lag(rate).over(series_window)
    discount = F.pow(1 + rate, -years)
    days_held = F.datediff("trading_date", F.lag("trading_date").over(series_window))
    price = F.try_divide(coupon, rate) * (1 - discount) + discount
    factor = F.when(coupon.isNull(), 1.0).otherwise(
        coupon * days_held / _DAYS_PER_YEAR + price
    )
    return (
        quotes.select(*QUOTE_KEY, factor.alias("factor"))
        .withColumn("growth", F.product("factor").over(cumulative_frame(series_window)))
        .withColumn(
            "peak_share",
            F.col("growth") / F.max("growth").over(cumulative_frame(series_window)),
        )
    )


def compute_yield_rebound(records: DataFrame, base_year: int = 2019) -> DataFrame:
    """Compare each series' quarterly mean yield with its mean yield in ``base_year``.

    ``all_above`` is true when every tenure in the history exceeded its baseline in that quarter.
    Tenures without a baseline are ignored.
    """
    quarterly_totals = (
        get_latest_quotes(records)
        .groupBy(
            *SERIES_KEY, truncate_to_quarter(F.col("trading_date")).alias("quarter")
        )
        .agg(F.sum("tra_yie_close").alias("total"), F.count("*").alias("quotes"))
    )
    base_total, base_count = (
        F.sum(F.when(F.year("quarter") == base_year, F.col(name))).over(
            Window.partitionBy(*SERIES_KEY)
        )
        for name in ("total", "quotes")
    )
    quarterly_means = quarterly_totals.select(
        *SERIES_KEY,
        "quarter",
        (F.col("total") / F.col("quotes")).alias("mean_close"),
        (base_total / base_count).alias("base_close"),
    )
    gaps = materialize(
        quarterly_means.withColumn(
            "gap", rounded(F.col("mean_close") - F.col("base_close"))
        )
    )
    curves = OrderedGroups.measured(gaps, [*HISTORY_KEY, "quarter"], ["tenure"])
    flagged_curves = curves.with_totals(all_above=F.bool_and(F.col("gap") > 0))
    return flagged_curves.rows().select(*gaps.columns, "all_above")


def compute_recession_lead_times(
    records: DataFrame, labour: DataFrame, market_areas: DataFrame
) -> DataFrame:
    """Find the first recession signal on or after each inversion's start, per area of its market."""
    # Both the signal dates per area and the inversions per history are bounded by the date range.
    signals = (
        find_signal_onsets(labour)
        .groupBy("area_id")
        .agg(F.collect_set("date").alias("fired"))
    )
    market_area_pairs = market_areas.select("market_id", "area_id").dropna().distinct()
    area_signals = market_area_pairs.join(signals, "area_id", "left")
    inversions = materialize(find_inversions(records))
    signal_date = F.array_min(F.filter("fired", lambda day: day >= F.col("start_date")))
    return (
        join_lookup(
            area_signals, inversions, ["market_id"], "inner", sized_on=market_areas
        )
        .select(
            *HISTORY_KEY,
            "start_date",
            "area_id",
            "end_date",
            signal_date.alias("signal_date"),
        )
        .withColumn("lead_days", F.datediff("signal_date", "start_date"))
    )


def bond_holding_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total returns (interest and price) and drawdowns for constant-tenure holdings."""
    return compute_holding_returns(read_dataset(spark, data_dir, "bond_records"))


def yield_rebound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tenure's quarterly yield with 2019, flagging quarters where all were higher."""
    return compute_yield_rebound(read_dataset(spark, data_dir, "bond_records"))


def inversion_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time from each yield inversion to the recession signal, per market area."""
    dataset_names = ("bond_records", "labour_force", "market_areas")
    return compute_recession_lead_times(
        *[read_dataset(spark, data_dir, name) for name in dataset_names]
    )
