"""Bond analyses: trade ordering, volume, time to maturity and their relationship to yields.

Functions that take ``issues`` expect the output of :func:`get_traded_issues`.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.dates import quarter_number, truncate_to_quarter
from macrotide.functions.numbers import log_volume, rounded
from macrotide.operators.histograms import histogram_2d
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.rows import event_window, filter_by_values
from macrotide.operators.series import aggregate_series_by_group
from macrotide.operators.statistics import (
    QUARTILES,
    correlation_matrix,
    describe_columns,
)
from macrotide.plans.bonds.records import (
    QUOTE_KEY,
    SERIES_KEY,
    get_trades,
    add_maturity_features,
)
from macrotide.sources.datasets import ISSUES, SECURITIES, TRADE_MEASURES, read_dataset

# Three-year yields dipped around this date, shortly after a general election.
EVENT_DAY = date(2013, 5, 8)
EVENT_TENURE = "3Y"
EVENT_WINDOW_DAYS = 7

# Sort by numeric tenure within each day, so that 3Y comes before 10Y.
TRADING_ORDER = ("trading_date", "tenure_years", "seq")

_TIME_TO_MATURITY_COLUMNS = ("remaining_annual_payments", "remaining_months")
_MONTH_BIN_EDGES = list(range(0, 201, 25))
_YIELD_BIN_EDGES = [i / 2 for i in range(11)]


def get_traded_issues(records: DataFrame) -> DataFrame:
    """Return typed investment issues with maturity features, excluding no-trade days."""
    return add_maturity_features(get_trades(records, ISSUES))


def rank_by_date_and_tenure(trades: DataFrame, sized_on: DataFrame) -> DataFrame:
    """Add each trade's ``position`` within its dataset, across all markets, with nulls last."""
    sort_order = [F.asc_nulls_last(name) for name in TRADING_ORDER]
    return (
        OrderedGroups.measured(trades, ["dataset"], sort_order, sized_on)
        .number("position")
        .rows()
    )


def filter_trades_around_event(
    issues: DataFrame,
    event_date: date = EVENT_DAY,
    tenure: str = EVENT_TENURE,
    window_days: int = EVENT_WINDOW_DAYS,
) -> DataFrame:
    """Return the trades of one tenure within ``window_days`` of ``event_date``."""
    event_trades = event_window(
        filter_by_values(issues, tenure=tenure), "trading_date", event_date, window_days
    )
    return event_trades.select(
        "seq", "market_id", "trading_date", "day_offset", *TRADE_MEASURES
    )


def filter_by_remaining_payments(issues: DataFrame, num_payments: int = 2) -> DataFrame:
    """Return trades in bonds with exactly ``num_payments`` annual payments remaining."""
    return filter_by_values(issues, remaining_annual_payments=num_payments).select(
        "seq",
        "market_id",
        "trading_date",
        "tenure",
        "tra_yie_close",
        "tot_vol",
        "remaining_months",
    )


def tenure_series(trades: DataFrame) -> DataFrame:
    """Compute the daily mean per tenure of the closing yield (issues) or coupon (securities)."""
    is_issue = F.col("dataset") == ISSUES
    values = trades.withColumn(
        "value", F.when(is_issue, F.col("tra_yie_close")).otherwise(F.col("coupon"))
    )
    measure = F.when(is_issue, "tra_yie_close").otherwise("coupon").alias("measure")
    daily_means = aggregate_series_by_group(values, "trading_date", "value", SERIES_KEY)
    return daily_means.select(*QUOTE_KEY, measure, "value", "n")


def _aggregate_quarterly_totals(issues: DataFrame) -> DataFrame:
    valid_issues = issues.where(
        F.col("tenure").isNotNull() & F.col("trading_date").isNotNull()
    )
    quarter = truncate_to_quarter(F.col("trading_date")).alias("quarter")
    totals = valid_issues.groupBy("market_id", "tenure", quarter).agg(
        F.min("tenure_years").alias("tenure_years"),
        F.min("trading_date").alias("first_trading_date"),
        F.coalesce(F.sum("tot_vol"), F.lit(0.0)).alias("volume"),
    )
    return totals.select(
        "market_id",
        "tenure",
        "quarter",
        quarter_number(F.col("quarter")).alias("quarter_no"),
        "tenure_years",
        "first_trading_date",
        "volume",
        log_volume(F.col("volume")).alias("log_volume"),
    )


def quarterly_volume(issues: DataFrame, sized_on: DataFrame) -> DataFrame:
    """Sum volume per market, tenure and quarter, adding a ``position`` by tenure and quarter."""
    sort_order = [F.asc_nulls_last("tenure_years"), "quarter", "tenure"]
    market_groups = OrderedGroups.measured(
        _aggregate_quarterly_totals(issues), ["market_id"], sort_order, sized_on
    )
    return market_groups.number("position").rows()


def fit_volume_trend(issues: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Fit a log-linear least-squares trend to each tenure's quarterly volume."""
    y, x = F.col("log_volume"), F.col("quarter_no")
    slope = F.regr_slope(y, x)
    has_variance = rounded(F.min("volume")) < rounded(F.max("volume"))
    fits = (
        _aggregate_quarterly_totals(issues)
        .where(F.col("volume") > 0)
        .groupBy("market_id", "tenure")
        .agg(
            F.count("*").cast("int").alias("quarters"),
            F.pow(10.0, 4 * slope).alias("yearly_factor"),
            F.pow(10.0, F.avg(y) + slope * (F.max(x) - F.avg(x))).alias("fitted_last"),
            F.when(has_variance, rounded(F.regr_r2(y, x))).alias("r2"),
        )
    )
    return fits.where(F.col("quarters") >= min_quarters)


def compute_feature_correlations(issues: DataFrame) -> DataFrame:
    """Compute each market's correlation matrix of trade measures and time to maturity."""
    return correlation_matrix(
        issues, [*TRADE_MEASURES, *_TIME_TO_MATURITY_COLUMNS], ["market_id"]
    )


def feature_summary(issues: DataFrame) -> DataFrame:
    """Compute each market's summary statistics for volume, daily change and time to maturity."""
    summary = describe_columns(
        issues, ["tot_vol", "daily_change", *_TIME_TO_MATURITY_COLUMNS], ["market_id"]
    )
    stat_columns = ("mean", "std", "min", *QUARTILES, "max")
    return summary.withColumns({name: rounded(F.col(name)) for name in stat_columns})


def maturity_yield_grid(issues: DataFrame) -> DataFrame:
    """Build a 2D histogram of each market's trades by months to maturity and daily low yield."""
    histogram = histogram_2d(
        issues,
        "remaining_months",
        "tra_yie_low",
        _MONTH_BIN_EDGES,
        _YIELD_BIN_EDGES,
        ["market_id"],
    )
    return histogram.withColumnsRenamed(
        {"x_from": "months_from", "y_from": "yield_from"}
    )


def _read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_traded_issues(read_dataset(spark, data_dir, "bond_records"))


def sort_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank issues and securities separately by date and numeric tenure, excluding no-trade days."""
    records = read_dataset(spark, data_dir, "bond_records")
    trades = add_maturity_features(get_trades(records, ISSUES, SECURITIES)).select(
        "seq",
        "dataset",
        "market_id",
        "trading_date",
        "tenure",
        "tenure_years",
        "tra_yie_close",
    )
    return rank_by_date_and_tenure(trades, sized_on=records)


def bond_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-year investment issues traded within a week of the May 2013 yield dip."""
    # Valid ISO dates sort lexicographically, so a string range filter can be pushed down to Parquet.
    start, end = (
        str(EVENT_DAY + timedelta(offset))
        for offset in (-EVENT_WINDOW_DAYS, EVENT_WINDOW_DAYS)
    )
    records = read_dataset(spark, data_dir, "bond_records")
    return filter_trades_around_event(
        get_traded_issues(records.where(F.col("trading_date").between(start, end)))
    )


def bonds_two_payments_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return investment issues traded with exactly two annual payments remaining."""
    return filter_by_remaining_payments(_read_issues(spark, data_dir))


def bond_tenure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily series per tenure: closing yields for issues and coupons for securities."""
    return tenure_series(
        get_trades(read_dataset(spark, data_dir, "bond_records"), ISSUES, SECURITIES)
    )


def quarterly_bond_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traded volume and log volume of investment issues per tenure and quarter."""
    records = read_dataset(spark, data_dir, "bond_records")
    return quarterly_volume(get_traded_issues(records), sized_on=records)


def volume_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-run growth of quarterly volume per tenure, with the fit's R-squared."""
    return fit_volume_trend(_read_issues(spark, data_dir))


def bond_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the yields, volume, daily change and time to maturity of investment issues."""
    return compute_feature_correlations(_read_issues(spark, data_dir))


def describe_bond_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize investment issue volume, daily change and time to maturity, with exact quartiles."""
    return feature_summary(_read_issues(spark, data_dir))


def maturity_yield_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count investment issue trades, binned by months to maturity and daily low yield."""
    return maturity_yield_grid(_read_issues(spark, data_dir))
