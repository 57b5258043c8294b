"""Cleaned and deduplicated price and lookup data shared by the price analyses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import truncate_to_month
from macrotide.functions.numbers import is_positive, nan_to_null
from macrotide.operators.dedup import dedup_first
from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.statistics import describe
from macrotide.sources.datasets import PRICE_KEY, read_dataset

# A series is the price history of one item at one premise (shop).
SERIES_KEY = ("premise_code", "item_code")


def drop_null_keys(feed: DataFrame) -> DataFrame:
    """Drop rows with a null in any ``PRICE_KEY`` column."""
    for name in PRICE_KEY:
        feed = feed.where(F.col(name).isNotNull())
    return feed


def filter_valid_prices(feed: DataFrame) -> DataFrame:
    """Return rows with non-null keys and a finite, positive price, without deduplicating."""
    return (
        drop_null_keys(feed)
        .where(is_positive(F.col("price")))
        .select("seq", *PRICE_KEY, "price")
    )


def _to_observations(deduplicated: DataFrame) -> DataFrame:
    valid_prices = deduplicated.where(is_positive(F.col("price")))
    return valid_prices.select(
        "seq", *PRICE_KEY, "price", truncate_to_month(F.col("date")).alias("month")
    )


def observations(feed: DataFrame) -> DataFrame:
    """Keep the first row per key, drop invalid prices and add a ``month`` column.

    As in the stored table, a later duplicate never replaces a first row with an invalid price.
    """
    return _to_observations(dedup_first(drop_null_keys(feed), PRICE_KEY))


def get_observations_by_series(feed: DataFrame) -> OrderedGroups:
    """Return :func:`observations` grouped by series and ordered by date.

    Normal-sized series are deduplicated after the single shuffle that all later steps reuse. Large
    series are deduplicated before they are shuffled.
    """

    def dedup_by_date(df: DataFrame) -> DataFrame:
        previous_date = F.lag("date").over(
            Window.partitionBy(*SERIES_KEY).orderBy("date", "seq")
        )
        flagged = df.withColumn("repeat", F.col("date").eqNullSafe(previous_date))
        return _to_observations(flagged.where(~F.col("repeat")))

    return (
        OrderedGroups.measured(drop_null_keys(feed), SERIES_KEY, ["date"])
        .transform(dedup_by_date, if_large=observations)
        .transform(lambda df: df.drop("seq"))
    )


def compute_monthly_means(feed: DataFrame) -> DataFrame:
    """Compute ``mean_price`` per series and month."""
    return get_observations_by_series(feed).aggregate(
        F.avg("price").alias("mean_price"), per=["month"]
    )


def _aggregate_medians(prices: DataFrame, sized_on: DataFrame) -> DataFrame:
    return describe(prices, "price", ["item_code", "month"], sized_on).select(
        "item_code",
        "month",
        F.col("n").alias("observations"),
        F.col("median").alias("median_price"),
    )


def compute_monthly_medians(feed: DataFrame) -> DataFrame:
    """Compute the exact ``median_price`` and the ``observations`` count per item and month."""
    return _aggregate_medians(observations(feed), feed)


def compute_stored_monthly_medians(stored_prices: DataFrame) -> DataFrame:
    """Like :func:`compute_monthly_medians`, but for a stored table and without deduplication."""
    valid_prices = drop_null_keys(stored_prices).where(is_positive(F.col("price")))
    return _aggregate_medians(
        valid_prices.withColumn("month", truncate_to_month(F.col("date"))),
        stored_prices,
    )


def dedup_lookup(lookup: DataFrame, join_key: str, *attributes: str) -> DataFrame:
    """Deduplicate a lookup table on ``join_key`` so that joins to it cannot fan out.

    Null keys are dropped, and duplicate keys take the minimum value of each attribute.
    """
    with_valid_keys = lookup.where(F.col(join_key).isNotNull())
    return with_valid_keys.groupBy(join_key).agg(
        *[F.min(name).alias(name) for name in attributes]
    )


def join_lookup_attributes(
    feed: DataFrame, items: DataFrame, premises: DataFrame
) -> DataFrame:
    """Left join item and premise attributes to the feed, returning each price row exactly once."""
    item_columns = ("item", "unit", "item_group", "item_category")
    premise_columns = ("premise_type", "state", "district")
    enriched = feed
    for lookup, join_key, match_flag, attributes in (
        (items, "item_code", "item_known", item_columns),
        (premises, "premise_code", "premise_known", premise_columns),
    ):
        deduplicated = dedup_lookup(lookup, join_key, *attributes).withColumn(
            match_flag, F.lit(True)
        )
        enriched = join_lookup(enriched, deduplicated, [join_key]).fillna(
            {match_flag: False}
        )
    price = nan_to_null(F.col("price")).alias("price")
    return enriched.select(
        "seq",
        *PRICE_KEY,
        price,
        *item_columns,
        *premise_columns,
        "item_known",
        "premise_known"
    )


def dedup_prices_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row to arrive for each price key, even if its price is invalid.

    ``copies`` is the number of input rows with that key.
    """
    deduplicated = dedup_first(
        read_dataset(spark, data_dir, "price_feed"), PRICE_KEY, count_as="copies"
    )
    return deduplicated.select(
        "seq", *PRICE_KEY, nan_to_null(F.col("price")).alias("price"), "copies"
    )


def enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the price feed with item and premise attributes, preserving the row count."""
    return join_lookup_attributes(
        read_dataset(spark, data_dir, "price_feed"),
        read_dataset(spark, data_dir, "item_lookup"),
        read_dataset(spark, data_dir, "premise_lookup"),
    )
