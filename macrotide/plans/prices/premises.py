"""Premise price levels, clustering, and entity resolution for duplicate registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.numbers import rounded
from macrotide.functions.text import normalise_label
from macrotide.models.clustering import k_means
from macrotide.models.effects import fit_ridge_effects
from macrotide.operators.components import connect_by_shared_attributes
from macrotide.operators.joins import join_lookup, join_totals
from macrotide.operators.ordering import OrderedGroups
from macrotide.plans.prices.observations import observations, get_observations_by_series
from macrotide.scratch import materialize
from macrotide.sources.datasets import read_dataset

# Prices are comparable across premises within the same item and month.
_ITEM_MONTH_KEY = ("item_code", "month")


def _select_log_prices(prices: DataFrame) -> DataFrame:
    return prices.select(
        "premise_code", *_ITEM_MONTH_KEY, F.log("price").alias("log_price")
    )


def estimate_price_levels(feed: DataFrame) -> DataFrame:
    """Estimate each premise's price level (base 100), controlling for item mix and visit month.

    Log prices are modelled as a premise effect plus an item-month effect. Premise effects are
    regularised as if each premise had one extra observation at the market price, which stabilises
    the estimates for premises with few observations.
    """
    prices = get_observations_by_series(feed).rows()
    effects = fit_ridge_effects(
        _select_log_prices(prices), "log_price", "premise_code", _ITEM_MONTH_KEY
    )
    return effects.select(
        "premise_code",
        F.col("n").alias("observations"),
        (100 * F.exp("effect")).alias("price_level"),
    )


def cluster_premises(feed: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster premises with k-means on their log-price deviations from the item-month mean.

    The features are the mean (``level``) and standard deviation (``spread``) of those deviations.
    """
    log_prices = materialize(_select_log_prices(observations(feed)))
    with_item_month_mean = join_totals(
        log_prices, _ITEM_MONTH_KEY, norm=F.avg("log_price")
    )
    deviation = F.col("log_price") - F.col("norm")
    features = with_item_month_mean.groupBy("premise_code").agg(
        rounded(F.avg(deviation)).alias("level"),
        rounded(F.stddev_pop(deviation)).alias("spread"),
    )
    clustered = k_means(features, ["level", "spread"], "premise_code", num_clusters)
    return clustered.withColumnRenamed("cluster", "segment")


def find_duplicate_groups(premises: DataFrame) -> DataFrame:
    """Group premise codes that transitively share an address, or a name within one district."""
    valid_premises = premises.where(F.col("premise_code").isNotNull())
    match_key_columns = [
        F.array(*[normalise_label(F.col(name)) for name in names])
        for names in (["address"], ["premise", "state", "district"])
    ]
    match_keys = valid_premises.select(
        "premise_code", F.explode(F.array(*match_key_columns)).alias("trait")
    )
    components = connect_by_shared_attributes(
        match_keys.where(F.forall("trait", F.isnotnull)), "premise_code", ["trait"]
    )

    members = (
        valid_premises.select("premise_code")
        .distinct()
        .join(components, "premise_code", "left")
        .select("premise_code", F.coalesce("root", "premise_code").alias("root"))
    )
    groups = OrderedGroups.measured(
        members, ["root"], ["premise_code"], sized_on=components
    )
    with_group_size = groups.with_totals(group_size=F.count("*")).rows()
    return with_group_size.select(
        "premise_code", F.col("root").alias("group_code"), "group_size"
    )


def merge_duplicate_histories(feed: DataFrame, premises: DataFrame) -> DataFrame:
    """Compute monthly mean prices per item and ``group_code`` for premises with multiple codes.

    Few premises have multiple codes, so the feed is filtered to them before the shuffle. An
    observation recorded under two codes of the same premise is counted once.
    """
    duplicate_premises = materialize(
        find_duplicate_groups(premises).where(F.col("group_size") > 1)
    )
    matched_feed = join_lookup(
        feed, duplicate_premises.drop("group_size"), ["premise_code"], "inner"
    )
    prices = observations(matched_feed.withColumn("premise_code", F.col("group_code")))
    return prices.groupBy(
        F.col("premise_code").alias("group_code"), *_ITEM_MONTH_KEY
    ).agg(F.count("*").alias("observations"), F.avg("price").alias("mean_price"))


def premise_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each premise's relative price level, controlling for item mix and visit month."""
    return estimate_price_levels(read_dataset(spark, data_dir, "price_feed"))


def segment_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment premises into four clusters by price level and price dispersion."""
    return cluster_premises(read_dataset(spark, data_dir, "price_feed"))


def link_duplicate_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that identify the same premise, so that its price history can be merged."""
    return find_duplicate_groups(read_dataset(spark, data_dir, "premise_lookup"))


def merged_premise_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one merged monthly price history for each premise registered under multiple codes."""
    return merge_duplicate_histories(
        read_dataset(spark, data_dir, "price_feed"),
        read_dataset(spark, data_dir, "premise_lookup"),
    )
