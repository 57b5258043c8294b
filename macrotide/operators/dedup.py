"""Deduplication and top-N selection by key.

Rows are partially aggregated map-side, before the shuffle, so a key with millions of duplicates
costs no more than any other. Where most keys are unique, :func:`reduce_by_key` restricts that step
to the hot keys. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide import settings
from macrotide.operators.sizing import (
    MAX_HOT_KEYS,
    find_hot_keys,
    key_hash,
    estimate_num_partitions,
)


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``reduce_fn``, which must group by ``keys`` or a superset, in tasks of bounded size.

    Map-side aggregation of mostly unique keys saves nothing, and holds a whole file split in memory.
    So only hot keys are pre-aggregated; the others are shuffled first, and only once. If ``rows`` is
    expensive to compute, pass the DataFrame it derives from as ``source_df`` to use for sizing.
    """
    spark = rows.sparkSession
    sizing_df = rows if source_df is None else source_df
    row_count = sizing_df.count()
    hot_keys = (
        find_hot_keys(sizing_df, keys)
        if row_count > settings.get_max_group_rows(spark)
        else []
    )
    if len(hot_keys) == MAX_HOT_KEYS:
        return reduce_fn(rows)
    num_partitions = estimate_num_partitions(spark, row_count)
    if not hot_keys:
        return reduce_fn(rows.repartition(num_partitions, *keys))
    is_hot = key_hash(keys).isin(hot_keys)
    return reduce_fn(rows.where(~is_hot).repartition(num_partitions, *keys)).union(
        reduce_fn(rows.where(is_hot))
    )


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, *extra_aggs: Column, lowest: bool
) -> DataFrame:
    order_agg, value_agg = (F.min, F.min_by) if lowest else (F.max, F.max_by)
    # One aggregate per column, rather than one over a struct, lets numeric data use a hash aggregate.
    aggs = [
        (order_agg(name) if name == order else value_agg(name, order)).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*aggs, *extra_aggs)


def dedup_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the lowest ``order`` per key, optionally adding the key's row count.

    ``order`` must be non-null and unique within a key.
    """
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    return _select_row_per_key(rows, keys, order, *count_aggs, lowest=True)


def dedup_last(rows: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep the row with the highest ``order`` per key; ``order`` must be non-null and unique per key."""
    return _select_row_per_key(rows, keys, order, lowest=False)


def distinct_rows(rows: DataFrame, order: str = "seq") -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the first row."""
    return dedup_first(rows, [name for name in rows.columns if name != order], order)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, ranked from 1 in ``place``.

    Spark pushes the limit on ``row_number`` down to every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= n)
