"""Price changes per item and per category.

All windows run over monthly aggregates, so the number of months bounds their partition size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import months_since_epoch
from macrotide.functions.numbers import percent_change, rounded
from macrotide.operators.joins import join_lookup
from macrotide.operators.series import LONG_WINDOW_ROWS, SHORT_WINDOW_ROWS, rolling_mean
from macrotide.plans.prices.observations import (
    SERIES_KEY,
    compute_monthly_means,
    compute_monthly_medians,
    dedup_lookup,
)
from macrotide.sources.datasets import read_dataset


def ratio_to_lagged(column: str, lag_months: int, *partition_keys: str) -> Column:
    """Divide ``column`` by its value exactly ``lag_months`` earlier; null if that is missing."""
    window = Window.partitionBy(*partition_keys).orderBy("month_no")
    return F.col(column) / F.first(column).over(
        window.rangeBetween(-lag_months, -lag_months)
    )


def add_month_numbers(monthly: DataFrame) -> DataFrame:
    """Add the ``month_no`` column that :func:`ratio_to_lagged` orders its window by."""
    return monthly.withColumn("month_no", months_since_epoch(F.col("month")))


def add_price_changes(medians: DataFrame) -> DataFrame:
    """Add each item's month-on-month and year-on-year percentage change in median price."""
    change_columns = {
        name: rounded(
            percent_change(ratio_to_lagged("median_price", lag_months, "item_code"))
        )
        for name, lag_months in (("mom_pct", 1), ("yoy_pct", 12))
    }
    return add_month_numbers(medians).withColumns(change_columns).drop("month_no")


def compute_momentum(medians: DataFrame, surge_threshold_pct: float = 5.0) -> DataFrame:
    """Compute the percentage by which each item's short moving average exceeds its long one.

    Months at or above ``surge_threshold_pct`` are flagged, and ``first_surge`` is the earliest.
    """
    item_window = Window.partitionBy("item_code")
    price = F.col("median_price")
    ordered_window = item_window.orderBy("month")
    ratio = rolling_mean(price, ordered_window, SHORT_WINDOW_ROWS) / rolling_mean(
        price, ordered_window, LONG_WINDOW_ROWS
    )
    return (
        medians.select("item_code", "month", price)
        .withColumn("signal_pct", rounded(percent_change(ratio)))
        .withColumn(
            "surge",
            F.coalesce(F.col("signal_pct") >= surge_threshold_pct, F.lit(False)),
        )
        .withColumn(
            "first_surge",
            F.min(F.when(F.col("surge"), F.col("month"))).over(item_window),
        )
    )


def compute_chained_index(feed: DataFrame, items: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per category, starting at 100.

    A month's ``link`` is the geometric mean of price ratios over the series that were also priced
    in the category's previous month, so premises entering or leaving do not affect the index.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    log_ratios = compute_monthly_means(feed).select(
        "item_code",
        "month",
        F.lag("month").over(series_window).alias("from_month"),
        F.log(F.col("mean_price") / F.lag("mean_price").over(series_window)).alias(
            "log_ratio"
        ),
    )
    categories = dedup_lookup(items, "item_code", "item_category").dropna()
    month_pair_totals = (
        join_lookup(log_ratios, categories, ["item_code"], "inner", sized_on=feed)
        .groupBy("item_category", "month", "from_month")
        .agg(F.count("*").alias("series"), F.sum("log_ratio").alias("log_ratio"))
    )

    category_window = Window.partitionBy("item_category").orderBy(F.unix_date("month"))
    previous_month = F.max("month").over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    matched_count = F.sum(F.when(F.col("consecutive"), F.col("series")).otherwise(0))
    log_ratio_sum = F.sum(
        F.when(F.col("consecutive"), F.col("log_ratio")).otherwise(0.0)
    )
    links = (
        month_pair_totals.withColumn(
            "consecutive", F.col("from_month") == previous_month
        )
        .groupBy("item_category", "month")
        .agg(
            matched_count.alias("matched"),
            (log_ratio_sum / F.greatest(matched_count, F.lit(1))).alias("log_link"),
        )
    )
    return links.select(
        "item_category",
        "month",
        "matched",
        F.exp("log_link").alias("link"),
        (100 * F.exp(F.sum("log_link").over(category_window))).alias("price_index"),
    )


def item_price_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's month-on-month and year-on-year change in median price."""
    return add_price_changes(
        compute_monthly_medians(read_dataset(spark, data_dir, "price_feed"))
    )


def price_momentum_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price surges by comparing each item's short and long moving averages."""
    return compute_momentum(
        compute_monthly_medians(read_dataset(spark, data_dir, "price_feed"))
    )


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly consumer price index per category, matching prices by premise and item."""
    return compute_chained_index(
        read_dataset(spark, data_dir, "price_feed"),
        read_dataset(spark, data_dir, "item_lookup"),
    )
