"""Price distribution statistics and outlier detection per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.numbers import is_positive, rounded
from macrotide.operators.histograms import histogram
from macrotide.operators.joins import join_lookup
from macrotide.operators.statistics import QUARTILES, describe
from macrotide.plans.prices.observations import observations
from macrotide.scratch import materialize
from macrotide.sources.datasets import PRICE_KEY, read_dataset


def detect_outliers(
    feed: DataFrame, iqr_multiplier: float = 3.0, min_observations: int = 8
) -> DataFrame:
    """Return observations more than ``iqr_multiplier`` IQRs outside their item's monthly quartiles.

    Item-months with fewer than ``min_observations`` are skipped, as their quartiles are unreliable.
    """
    group_keys = ["item_code", "month"]
    prices = materialize(observations(feed))
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences = (
        describe(prices, "price", group_keys)
        .where(F.col("n") >= min_observations)
        .select(
            *group_keys,
            rounded(F.col("q1") - margin).alias("low_fence"),
            rounded(F.col("q3") + margin).alias("high_fence"),
        )
    )
    return (
        join_lookup(prices, materialize(fences), group_keys, "inner")
        .where(~F.col("price").between(F.col("low_fence"), F.col("high_fence")))
        .select("seq", *PRICE_KEY, "price", "low_fence", "high_fence")
    )


def estimate_quartiles(feed: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate yearly quartiles per item from mergeable sketches.

    The rank error is at most about ``n / accuracy``.
    """
    valid_prices = feed.where(
        F.col("date").isNotNull()
        & F.col("item_code").isNotNull()
        & is_positive(F.col("price"))
    )
    estimates = F.percentile_approx("price", list(QUARTILES.values()), accuracy)
    return valid_prices.groupBy("item_code", F.year("date").alias("year")).agg(
        F.count("*").alias("n"),
        F.min("price").alias("min"),
        *[estimates[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("price").alias("max"),
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's raw prices in ten equal-width bins between its minimum and maximum."""
    feed = read_dataset(spark, data_dir, "price_feed")
    return histogram(
        feed.where(F.col("item_code").isNotNull()), "price", by=["item_code"]
    )


def describe_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation and exact quartiles of deduplicated prices by item."""
    feed = read_dataset(spark, data_dir, "price_feed")
    summary = describe(observations(feed), "price", ["item_code"], sized_on=feed)
    return summary.withColumn("std", rounded(F.col("std")))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that are outliers for their item and month, such as decimal point errors."""
    return detect_outliers(read_dataset(spark, data_dir, "price_feed"))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly price quartiles per item in a single pass with bounded memory."""
    return estimate_quartiles(read_dataset(spark, data_dir, "price_feed"))
