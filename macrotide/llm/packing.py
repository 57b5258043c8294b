"""Bin packing of document pieces into training sequences with the sum-of-squares algorithm.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm balances
the number of open sequences across gap sizes (remaining capacity), so most later pieces fit
exactly. The original targets unbounded streams and may open a sequence while another has room. On
a finite corpus those sequences would stay half empty, so this variant opens a new one only when a
piece does not fit in any open sequence.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import map_batches
from macrotide.operators.joins import join_lookup
from macrotide.scratch import materialize

_SHARD_SHIFT = 32


class OpenSequences:
    """The partially filled sequences of one shard, indexed by remaining capacity (gap)."""

    def __init__(self, capacity: int) -> None:
        self.opened = 0
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._with_gap: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece to minimize the sum of squared gap counts; return (sequence, offset)."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must hold 1 to {self._capacity} tokens, not {length}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence, self.opened = self.opened, self.opened + 1
        else:
            sequence = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._with_gap[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the lowest-cost gap (smallest on ties), or the full capacity if none fits."""
        gaps = np.flatnonzero(self._counts[length:]) + length
        if not len(gaps):
            return self._capacity
        cost_increase = np.where(gaps > length, 2 * self._counts[gaps - length] + 1, 0)
        cost_decrease = 2 * self._counts[gaps] - 1
        return int(gaps[np.argmin(cost_increase - cost_decrease)])


def _compute_placements(
    lengths: DataFrame, capacity: int, shard_pieces: int
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each ``row``."""
    # A full-length piece fills its own sequence, so it does not count towards the shard size.
    n_shards = 1 + lengths.where(F.col("length") < capacity).count() // shard_pieces
    shard = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_shards))
    # Use extra partitions so that two shards are less likely to hash to the same task.
    sharded = lengths.withColumn("shard", shard).repartition(4 * n_shards, "shard")
    sorted_pieces = sharded.sortWithinPartitions(
        "shard", F.desc("length"), "doc_id", "piece"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, sequences = None, None
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            placements = np.empty((2, len(shard_ids)), np.int64)
            for row, length in enumerate(batch["length"].fill_null(0).to_pylist()):
                if shard_ids[row] != current_shard:
                    current_shard = shard_ids[row]
                    sequences = OpenSequences(capacity)
                placements[:, row] = sequences.place(length)
            sequence_ids = (shard_ids << _SHARD_SHIFT) + placements[0]
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": sequence_ids,
                    "offset": placements[1],
                }
            )

    return map_batches(
        sorted_pieces, pack_partition, "row long, sequence_id long, offset long"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 32_768
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    The pieces are materialized once, and only their lengths are hash-partitioned into shards of
    about ``shard_pieces`` pieces. Each shard is packed longest piece first, with ties broken by
    ``doc_id`` and ``piece``, so the result does not depend on input partitioning. Every row is
    placed, including duplicates, and pieces are contiguous within a sequence. Other columns are
    passed through; existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    item = F.struct("*").alias("item")
    payload = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        payload.select(item, F.monotonically_increasing_id().alias("row"))
    )
    lengths = indexed.select("row", "item.doc_id", "item.piece", "item.length")
    placements = materialize(_compute_placements(lengths, capacity, shard_pieces))
    return join_lookup(indexed, placements, ["row"], "inner").select(
        "item.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, and ``ids`` and ``pieces`` in offset order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
