"""Join helpers that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide import settings
from macrotide.operators.sizing import (
    MAX_HOT_KEYS,
    fits_broadcast,
    find_hot_keys,
    key_hash,
)
from macrotide.scratch import materialize


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join on ``keys``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class LookupJoin:
    """A strategy for joining a fact table to a lookup table, chosen once and reusable in a loop.

    A small lookup table is broadcast. Otherwise both sides are shuffled, and each hot key is salted
    across all shuffle partitions, with its lookup row replicated for each salt value.
    If the number of hot keys reaches ``MAX_HOT_KEYS``, every key is salted.
    """

    keys: Sequence[str]
    broadcast: bool
    hot: Sequence[int] = ()

    @classmethod
    def choose(
        cls, fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> "LookupJoin":
        """Choose a broadcast join if the lookup fits; otherwise find the fact table's hot keys."""
        if fits_broadcast(lookup_df):
            return cls(keys, broadcast=True)
        return cls(keys, broadcast=False, hot=find_hot_keys(fact_df, keys))

    def apply(
        self,
        fact_df: DataFrame,
        lookup_df: DataFrame,
        how: str = "left",
        nulls_equal: bool = False,
    ) -> DataFrame:
        """Run an inner, left, semi or anti join with the fact table on the left."""
        keys = list(self.keys)
        if self.broadcast:
            lookup_df = F.broadcast(lookup_df)
        elif self.hot:
            num_partitions = settings.get_shuffle_partitions(fact_df.sparkSession)
            is_hot = F.lit(len(self.hot) >= MAX_HOT_KEYS) | key_hash(keys).isin(
                *self.hot
            )
            num_salts = F.when(is_hot, num_partitions).otherwise(1)
            fact_df = fact_df.withColumn("_salt", F.spark_partition_id() % num_salts)
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            keys.append("_salt")
        if not self.broadcast:
            # Force a sort-merge join: Spark estimates from compressed file size and might
            # otherwise broadcast a lookup table that was measured as too large.
            lookup_df = lookup_df.hint("merge")
        if nulls_equal:
            return join_nulls_equal(fact_df, lookup_df, keys, how).drop("_salt")
        return fact_df.join(lookup_df, keys, how).drop("_salt")


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
    sized_on: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table of any size; see :class:`LookupJoin`.

    ``lookup_df`` is evaluated twice, first to measure its size, so materialize it if it is
    expensive. If ``fact_df`` is expensive, pass its source as ``sized_on`` to find hot keys there.
    """
    strategy = LookupJoin.choose(
        fact_df if sized_on is None else sized_on, lookup_df, keys
    )
    return strategy.apply(fact_df, lookup_df, how, nulls_equal)


def join_totals(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group to one partition."""
    totals_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    if keys:
        return join_lookup(df, materialize(totals_df), keys, "inner", nulls_equal=True)
    totals_row = totals_df.first()
    return df.withColumns(
        {
            field.name: F.lit(totals_row[field.name]).cast(field.dataType)
            for field in totals_df.schema
        }
    )


def aligned_difference(
    left: DataFrame, right: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join the two sides and compute left minus right for each of ``columns``.

    Differences are null for unmatched keys; ``in_left`` and ``in_right`` flag the sides present.
    """
    left_values = left.select(*on, F.struct(*columns).alias("_left"))
    right_values = right.select(*on, F.struct(*columns).alias("_right"))
    return left_values.join(right_values, list(on), "full").select(
        *on,
        F.col("_left").isNotNull().alias("in_left"),
        F.col("_right").isNotNull().alias("in_right"),
        *[
            (F.col("_left")[name] - F.col("_right")[name]).alias(name)
            for name in columns
        ],
    )
