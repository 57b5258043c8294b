"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

The method is from Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Codes are split into ``m`` segments, each indexed by its value. Step ``m * r + s`` probes segment
``s`` with ``r`` bits flipped, and a code at distance ``d`` is found no later than step ``d``.
A query can therefore stop once the step reaches its k-th smallest verified distance.

Spark partitions the codes into shards and the queries into blocks. Each task indexes one shard and
searches it for one block, so lookups never cross the network. Spark then merges the shard results.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from macrotide.operators.dedup import top_n_per_key
from macrotide.operators.joins import join_lookup
from macrotide.scratch import materialize

_MIN_SEGMENT_BITS, _MAX_SEGMENT_BITS = 4, 20
_LOOKUP_BATCH_SIZE = 1 << 18


def sign_code(vector: str | Column) -> Column:
    """Encode a vector as one bit per dimension, set where the value is positive.

    Returns null for a null or empty vector.
    """

    def encode_hex_byte(index: Column) -> Column:
        values = [
            F.nanvl(F.get(vector, 8 * index + bit), F.lit(0.0)) for bit in range(8)
        ]
        bits = [
            F.when(value > 0, 128 >> bit).otherwise(0)
            for bit, value in enumerate(values)
        ]
        return F.lpad(F.hex(sum(bits)), 2, "0")

    indices = F.sequence(F.lit(0), F.floor((F.size(vector) - 1) / 8).cast("int"))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(indices, encode_hex_byte), "")),
    )


class _MultiIndex:
    """An index with one hash table per code segment. Codes are given as rows of bytes."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._bits = 8 * codes.shape[1]
        # A segment width of about log2(number of codes) keeps the buckets small.
        num_segments = round(self._bits / max(_MIN_SEGMENT_BITS, math.log2(len(codes))))
        num_segments = max(num_segments, math.ceil(self._bits / _MAX_SEGMENT_BITS))
        self._bounds = list(
            pairwise(self._bits * i // num_segments for i in range(num_segments + 1))
        )
        self._tables = []
        for (start, end), values in zip(self._bounds, self._segments(codes)):
            bucket_sizes = np.bincount(values, minlength=1 << (end - start))
            self._tables.append((np.argsort(values), lengths_to_offsets(bucket_sizes)))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's ``k`` nearest codes.

        Ties are broken by row index.
        """
        # Each result is encoded as a single sort key: ``distance * num_codes + row_idx``.
        num_codes = len(self._codes)
        query_segments = list(self._segments(queries))
        top_k = np.tile(
            (self._bits + 1) * num_codes + np.arange(min(k, num_codes)),
            (len(queries), 1),
        )
        for step in range(self._bits + 1):
            pending = np.flatnonzero(top_k[:, -1] // num_codes >= step)
            if not len(pending):
                break
            radius, segment = divmod(step, len(self._bounds))
            for query_idx, row_idx in self._candidates(
                segment, radius, pending, query_segments[segment]
            ):
                bit_diffs = np.bitwise_count(
                    queries.take(query_idx, 0) ^ self._codes.take(row_idx, 0)
                )
                sort_keys = bit_diffs.sum(axis=1, dtype=np.int64) * num_codes + row_idx
                is_better = sort_keys < top_k[query_idx, -1]
                _merge_top_k(
                    top_k,
                    query_idx[is_better],
                    sort_keys[is_better],
                    limit=(self._bits + 2) * num_codes,
                )
        return np.divmod(top_k, num_codes)

    def _segments(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        for start, end in self._bounds:
            segment_bytes = codes[:, start // 8 : math.ceil(end / 8)]
            packed = segment_bytes @ 256 ** np.arange(segment_bytes.shape[1])[::-1]
            yield (packed >> (-end % 8)) & ((1 << (end - start)) - 1)

    def _candidates(
        self, segment: int, radius: int, pending: np.ndarray, segment_values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and row indices whose segment differs in exactly ``radius`` bits."""
        rows, offsets = self._tables[segment]
        masks = np.flatnonzero(np.bitwise_count(np.arange(len(offsets) - 1)) == radius)
        for query_batch in np.array_split(
            pending, 1 + len(pending) * len(masks) // _LOOKUP_BATCH_SIZE
        ):
            buckets = (segment_values[query_batch, None] ^ masks).ravel()
            sizes = offsets[buckets + 1] - offsets[buckets]
            non_empty = np.flatnonzero(sizes)
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(sizes[non_empty]) // _LOOKUP_BATCH_SIZE)
                )
                + 1
            )
            for probes in np.split(non_empty, split_points):
                candidate_rows = rows[
                    concat_ranges(offsets[buckets[probes]], sizes[probes])
                ]
                yield np.repeat(
                    query_batch[probes // len(masks)], sizes[probes]
                ), candidate_rows


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, sort_keys: np.ndarray, limit: int
) -> None:
    """Merge sort keys below ``limit`` into each query's sorted top k in place, dropping duplicates."""
    affected = sorted_distinct(query_idx)
    existing = affected[:, None] * limit + top_k[affected]
    merged = sorted_distinct(np.append(existing, query_idx * limit + sort_keys))
    starts = np.searchsorted(merged, affected * limit)
    top_k[affected] = merged[starts[:, None] + np.arange(top_k.shape[1])] % limit


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return ``code``, ``id`` and ``distance`` of the nearest shard rows for each code in a block."""
    shard, distances, rows = shard.sort_by("id"), *np.empty(
        (2, len(block), 0), np.int64
    )
    if len(shard) and len(block):
        codes, queries = (
            flatten_bytes(table["code"].combine_chunks())[0].reshape(len(table), -1)
            for table in (shard, block)
        )
        distances, rows = _MultiIndex(codes).search(queries, k)
    return pa.table(
        {
            "code": block["code"].take(np.arange(len(block)).repeat(rows.shape[1])),
            "id": shard["id"].take(rows.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each code into ``partition_col`` and replicate its row for each ``replica_col`` value."""
    partitioned = df.withColumn(
        partition_col, F.pmod(F.hash("code"), F.lit(num_partitions))
    )
    return partitioned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def find_nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Find the ``k`` rows of ``codes`` nearest to each query by Hamming distance.

    Both inputs have ``id`` and a binary ``code``. Returns ``query_id``, ``rank`` (1-based),
    ``neighbour_id`` and ``distance``, with ties broken by smallest id. Self-matches are included.
    Rows with a null id or code are ignored, duplicate rows are dropped, and shorter codes are
    right-padded with zero bits. If there are fewer than ``k`` codes, all are returned for each
    query. Each task holds about ``shard_bytes`` of codes and a similar volume of results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        materialize(df.select(F.col("id").cast("long"), "code").dropna().distinct())
        for df in (codes, queries)
    ]
    agg_exprs = (F.count("*"), F.max(F.length("code")))
    counts, lengths = zip(*[df.agg(*agg_exprs).first() for df in inputs])
    code_bytes = max(length or 1 for length in lengths)
    padded_code = F.rpad("code", code_bytes, F.lit(bytes(1)))
    padded_codes, padded_queries = (df.withColumn("code", padded_code) for df in inputs)
    num_shards = 1 + counts[0] * code_bytes // shard_bytes
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        1 + counts[1] * k * code_bytes // shard_bytes, parallelism // num_shards
    )

    # Among rows that share a code, only the k with the smallest ids can be in any query's top k.
    code_shards = _partition_and_replicate(
        top_n_per_key(padded_codes, ["code"], ["id"], k),
        "shard",
        num_shards,
        "block",
        num_blocks,
    )
    query_blocks = _partition_and_replicate(
        padded_queries.select("code").distinct(),
        "block",
        num_blocks,
        "shard",
        num_shards,
    )
    cogrouped = code_shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    shard_results = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        "code binary, id long, distance int",
    )
    top_k = materialize(top_n_per_key(shard_results, ["code"], ["distance", "id"], k))
    return join_lookup(
        padded_queries.withColumnRenamed("id", "query_id"), top_k, ["code"], "inner"
    ).select(
        "query_id",
        F.col("place").alias("rank"),
        F.col("id").alias("neighbour_id"),
        "distance",
    )
