"""Bootstrap confidence intervals for the mean of groups of any size.

Rows are counted per distinct value, and a group's sorted values are split into shards. A resample
draws ``n`` ranks from the whole group; every shard derives its number of draws from the group's
seed, so the shards resample independently and still add up to an exact bootstrap.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide import settings
from macrotide.operators.statistics import count_distinct_values, add_cumulative_counts

# Up to this many rows per distinct value, drawing single ranks is faster than a multinomial draw.
_LOW_MULTIPLICITY_THRESHOLD = 8


def bootstrap_mean(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    shard_ranks: int = 2048,
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and percentile bootstrap interval (``low``, ``high``).

    The result depends on the values and the seed only, not on how the rows are partitioned.
    """

    @F.pandas_udf("array<double>")
    def resample_sums_udf(shards: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [
                _compute_shard_resample_sums(shard, resamples)
                for shard in shards.itertuples()
            ]
        )

    value, frequency = F.col(column), F.col("copies")
    ranked = add_cumulative_counts(
        count_distinct_values(df.where(value.isNotNull()), column, by)
    )
    sorted_values = F.sort_array(
        F.collect_list(F.struct(value.cast("double").alias("value"), frequency))
    )
    shards_df = ranked.aggregate(
        F.min(F.col("reached") - frequency).alias("start"),
        sorted_values["value"].alias("numbers"),
        sorted_values["copies"].alias("copies"),
        F.sum(value * frequency).alias("total"),
        per=["n", F.ceil(F.col("reached") / shard_ranks).alias("shard")],
    ).repartition(settings.get_shuffle_partitions(df.sparkSession), *by, "shard")
    group_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 1).alias("seed")
    sums = resample_sums_udf(F.struct(group_seed, "n", "start", "numbers", "copies"))
    combined_df = (
        shards_df.withColumn("sums", array_to_vector(sums))
        .groupBy(*by, "n")
        .agg(F.sum("total").alias("total"), Summarizer.sum(F.col("sums")).alias("sums"))
        .withColumn("sums", F.sort_array(vector_to_array(F.col("sums"))))
    )

    def percentile(quantile: float) -> Column:
        index, fraction = divmod(quantile * (resamples - 1), 1)
        lower, upper = (
            F.col("sums")[min(int(index) + offset, resamples - 1)] for offset in (0, 1)
        )
        return (lower + fraction * (upper - lower)) / F.col("n")

    tail = (1 - confidence) / 2
    return combined_df.select(
        *by,
        "n",
        (F.col("total") / F.col("n")).alias("mean"),
        percentile(tail).alias("low"),
        percentile(1 - tail).alias("high"),
    )


def _count_draws_below_rank(rank: int, n: int, seed: int, resamples: int) -> np.ndarray:
    """Count how many of each resample's ``n`` draws fall in the first ``rank`` of ``n`` ranks.

    The rank range is bisected repeatedly, with each split seeded by its interval, so that calls
    for different ranks describe the same draws.
    """
    low, high = 0, n
    draws_below = np.zeros(resamples, dtype=np.int64)
    draws_in_range = np.full(resamples, n)
    while low < rank < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_draws = rng.binomial(draws_in_range, (middle - low) / (high - low))
        if rank >= middle:
            low = middle
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
        else:
            high, draws_in_range = middle, left_draws
    return draws_below + draws_in_range if rank >= high else draws_below


def _compute_shard_resample_sums(shard: tuple, resamples: int) -> np.ndarray:
    """Return one shard's partial sum for each resample."""
    shard_size = int(shard.copies.sum())
    draws_before_start, draws_before_end = (
        _count_draws_below_rank(rank, shard.n, shard.seed, resamples)
        for rank in (shard.start, shard.start + shard_size)
    )
    draw_counts = draws_before_end - draws_before_start
    rng = np.random.default_rng([shard.seed, shard.start])
    if shard_size > _LOW_MULTIPLICITY_THRESHOLD * len(shard.copies):
        return (
            rng.multinomial(draw_counts, shard.copies / shard_size) * shard.numbers
        ).sum(axis=1)
    samples = rng.choice(
        np.repeat(shard.numbers, shard.copies), (resamples, draw_counts.max())
    )
    return samples.sum(
        axis=1, where=np.arange(draw_counts.max()) < draw_counts[:, None]
    )
