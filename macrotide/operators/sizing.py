"""Cheap size and skew estimates for choosing between equivalent execution plans.

Each function runs at most one small Spark job and returns a bounded result to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from macrotide import settings

# Expected number of sampled rows for a group at the size limit. This keeps group size estimates
# within a few percent without shuffling the full table.
_TARGET_SAMPLE_HITS = 1000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# By default Spark uses the bypass merge shuffle, which neither sorts nor spills, for up to this
# many partitions. Partitions may grow by a fixed factor before their count exceeds the threshold.
_BYPASS_MERGE_THRESHOLD = 200
_PARTITION_GROWTH_FACTOR = 16

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which may contain nulls."""
    return F.xxhash64(F.lit(0), *keys)


def _find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    max_group_rows = settings.get_max_group_rows(df.sparkSession)
    fraction = min(1.0, _TARGET_SAMPLE_HITS / max_group_rows)
    sample_df = df.select(*keys).sample(fraction=fraction, seed=0)
    counts_df = sample_df.groupBy(key_hash(keys).alias("key")).count()
    return counts_df.where(F.col("count") > max_group_rows * fraction)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the :func:`key_hash` of the largest groups that exceed the per-task row limit."""
    largest_groups = (
        _find_oversized_groups(df, keys).orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    )
    return [group.key for group in largest_groups]


def is_high_cardinality(df: DataFrame, column: str) -> bool:
    """Return whether a column has more distinct values than one task should handle."""
    distinct_count = df.agg(F.approx_count_distinct(column)).first()[0]
    return distinct_count > settings.get_max_group_rows(df.sparkSession)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and bounds the rows per partition.

    Spark sizes partitions by compressed bytes, which are a poor proxy for in-memory size.
    """
    target_count = row_count / settings.get_rows_per_task(spark)
    num_partitions = max(
        min(target_count, _BYPASS_MERGE_THRESHOLD),
        target_count / _PARTITION_GROWTH_FACTOR,
    )
    return max(math.ceil(num_partitions), spark.sparkContext.defaultParallelism)


def repartition_scan(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a plain scan across all cores if it has fewer input splits than cores.

    JSON compresses so well that one split can take minutes to parse. A large table has enough
    splits and is not shuffled. ``key`` should be unique.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores, key)
        if scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size is within the broadcast limit."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= settings.get_max_broadcast_bytes(df.sparkSession)
