"""Price aggregates by district, state and country."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from macrotide.functions.dates import truncate_to_month
from macrotide.functions.numbers import is_positive, rounded
from macrotide.operators.dedup import top_n_per_key
from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.statistics import describe, describe_value_counts
from macrotide.plans.prices.observations import (
    drop_null_keys,
    compute_monthly_means,
    dedup_lookup,
    get_observations_by_series,
)
from macrotide.sources.datasets import read_dataset

_LOCATION_COLUMNS = ("state", "district")
_ROLLUP_LEVELS = {"district": _LOCATION_COLUMNS, "state": ("state",), "country": ()}
_ITEM_MONTH_KEY = ("item_code", "month")
_ROLLUP_KEY = ("level", *_ITEM_MONTH_KEY, *_LOCATION_COLUMNS)


def _count_first_visits(seen: DataFrame, series: WindowSpec) -> DataFrame:
    """Set ``premises`` to 1 for each series' first observation in a month and to 0 otherwise.

    A premise has one location per rollup level, so the sum is a distinct count at every level.
    """
    is_first_in_month = ~F.col("month").eqNullSafe(F.lag("month").over(series))
    return seen.withColumn("premises", is_first_in_month.cast("long"))


def _explode_rollup_levels(prices_with_location: DataFrame) -> DataFrame:
    levels = [
        F.struct(
            F.lit(level).alias("level"),
            *[
                F.when(F.lit(name in level_columns), F.col(name)).alias(name)
                for name in _LOCATION_COLUMNS
            ],
        )
        for level, level_columns in _ROLLUP_LEVELS.items()
    ]
    return prices_with_location.select(
        *_ITEM_MONTH_KEY, "price", "premises", F.inline(F.array(*levels))
    )


def rollup_by_location(feed: DataFrame, premises: DataFrame) -> DataFrame:
    """Compute monthly price statistics per item at district, state and country level.

    Premises with an unknown state or district form their own group, so counts add up across
    levels. Every step operates within one item-month, so normal-sized groups need a single shuffle
    for all steps and levels. Larger groups are distributed across many tasks at each step.
    """
    locations = dedup_lookup(premises, "premise_code", *_LOCATION_COLUMNS)

    def join_locations(df: DataFrame) -> DataFrame:
        return join_lookup(df, locations, ["premise_code"], sized_on=feed)

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        visit_window = Window.partitionBy(*_ITEM_MONTH_KEY, "premise_code").orderBy(
            "date", "seq"
        )
        is_duplicate = F.col("date").eqNullSafe(F.lag("date").over(visit_window))
        flagged = (
            join_locations(df)
            .repartition(*_ITEM_MONTH_KEY)
            .withColumn("repeat", is_duplicate)
        )
        valid_prices = flagged.where(~F.col("repeat") & is_positive(F.col("price")))
        premise_count = F.sum("premises").alias("premises")
        by_price = _explode_rollup_levels(
            _count_first_visits(valid_prices, visit_window)
        ).groupBy(*_ROLLUP_KEY, "price")
        value_counts = by_price.agg(F.count("*").alias("copies"), premise_count)
        return describe_value_counts(
            OrderedGroups.bounded(value_counts, _ROLLUP_KEY, ["price"]),
            "price",
            premise_count,
        )

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        valid_prices = (
            get_observations_by_series(df)
            .with_neighbours(_count_first_visits, before=1)
            .rows()
        )
        return describe(
            _explode_rollup_levels(join_locations(valid_prices)),
            "price",
            _ROLLUP_KEY,
            also_sum=["premises"],
        )

    feed_with_month = drop_null_keys(feed).withColumn(
        "month", truncate_to_month(F.col("date"))
    )
    item_month_stats = OrderedGroups.measured(
        feed_with_month, _ITEM_MONTH_KEY, []
    ).transform(aggregate_small_groups, aggregate_large_groups)
    return item_month_stats.rows().select(
        *_ROLLUP_KEY,
        F.col("n").alias("observations"),
        "premises",
        *[
            F.col(name).alias(f"{name}_price")
            for name in ("mean", "median", "min", "max")
        ],
    )


def find_cheapest_premises(
    feed: DataFrame, premises: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` premises with the lowest mean price per month, state and item.

    Ties are broken by ``premise_code``.
    """
    states = dedup_lookup(premises, "premise_code", "state").dropna()
    means = compute_monthly_means(feed).withColumn(
        "mean_price", rounded(F.col("mean_price"))
    )
    means_with_state = join_lookup(
        means, states, ["premise_code"], "inner", sized_on=feed
    )
    group_keys = ["month", "state", "item_code"]
    cheapest = top_n_per_key(
        means_with_state, group_keys, ["mean_price", "premise_code"], top_n
    )
    return cheapest.select(*group_keys, "place", "premise_code", "mean_price")


def monthly_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly price statistics per item at district, state and country level."""
    return rollup_by_location(
        read_dataset(spark, data_dir, "price_feed"),
        read_dataset(spark, data_dir, "premise_lookup"),
    )


def cheapest_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest premises per item, state and month."""
    return find_cheapest_premises(
        read_dataset(spark, data_dir, "price_feed"),
        read_dataset(spark, data_dir, "premise_lookup"),
    )
