"""Corpus token counts and the mapping from tokens to the network's fixed set of symbols.

Each frequent token has a dedicated symbol. All other tokens are hashed by prefix into groups that
share a symbol, and each receives ``(count + 1) / mass`` of that symbol's probability. A group's
mass is the sum of its tokens' smoothed counts, plus one for unseen tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    build_binary_array,
    iter_chunks,
    hash_strings,
    map_batches,
    lengths_to_offsets,
    sum_segments,
    split_words,
)

# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_TOKEN = ""

ENCODED_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, log_masses double, symbols binary, "
    "unlisted array<string>"
)

# Token counting and the recurrent network are both more efficient on large batches of texts.
CHUNK_BYTES = 12 << 20
_PREFIX_BYTES = 3
_MAX_LISTED_TOKEN_BYTES = 64


def _assign_token_groups(tokens: pa.Array, groups: int) -> np.ndarray:
    prefixes = pc.binary_slice(tokens.cast(pa.binary()), 0, _PREFIX_BYTES)
    return (hash_strings(prefixes) % np.uint64(groups)).astype(np.int64)


def count_tokens(documents: DataFrame, groups: int) -> DataFrame:
    """Return each distinct ``token``, including ``END_TOKEN``, with its ``group`` and ``count``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            words, counts = split_words(chunk["text"])[0].value_counts().flatten()
            tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
            columns = [
                tokens,
                _assign_token_groups(tokens, groups),
                np.append(counts, len(chunk)),
            ]
            yield pa.record_batch(columns, names=["token", "group", "count"])

    partial_counts = map_batches(
        documents.select("text"), count_batches, "token string, group long, count long"
    )
    return partial_counts.groupBy("token", "group").agg(F.sum("count").alias("count"))


def _collect_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` tokens: ``END_TOKEN`` first, then the most frequent.

    Filters by a count threshold first, so tasks send only tokens that can make the cut.
    """
    # The histogram is small: a corpus of n tokens has fewer than sqrt(2 n) distinct counts.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .orderBy(F.desc("count"))
    )
    top_counts = histogram.limit(limit).toArrow()
    thresholds = top_counts["count"].to_numpy()[
        np.cumsum(top_counts["tokens"].to_numpy()) >= limit
    ]
    candidates = counts.where(
        (F.col("count") >= int(thresholds.max(initial=0)))
        | (F.col("token") == END_TOKEN)
    )
    return (
        candidates.orderBy(F.col("token") != END_TOKEN, F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


@dataclass(frozen=True)
class Vocabulary:
    """In-memory lookup of the most frequent tokens (``listed``), their counts and the symbols.

    There is one slot for each of the first ``own`` listed tokens, followed by ``own`` slots for
    token groups. ``symbols`` maps slots to symbols, and ``masses`` is indexed by symbol.
    """

    listed: pa.Array
    counts: np.ndarray
    own: int
    symbols: np.ndarray
    masses: np.ndarray

    @classmethod
    def from_counts(cls, counts: DataFrame, own: int, most_listed: int) -> "Vocabulary":
        """Build a vocabulary from token counts.

        Collects at most ``max(most_listed, own)`` short tokens and one total per group.
        """
        short_tokens = counts.where(F.octet_length("token") <= _MAX_LISTED_TOKEN_BYTES)
        top_tokens = _collect_top_tokens(short_tokens, max(most_listed, own))
        frequencies = top_tokens["count"].to_numpy()
        groups = top_tokens["group"].to_numpy()
        masses = np.ones(2 * own)
        for group, mass in (
            counts.groupBy("group").agg(F.sum(F.col("count") + 1)).collect()
        ):
            masses[own + group] += mass
        masses[: min(own, len(top_tokens))] += frequencies[:own]
        np.subtract.at(masses, own + groups[:own], frequencies[:own] + 1)
        order = np.argsort(-masses, kind="stable")
        symbols = np.argsort(order).astype("<u2")
        return cls(
            top_tokens["token"].combine_chunks(),
            frequencies,
            own,
            symbols,
            masses[order],
        )

    @property
    def end(self) -> int:
        """The end-of-document symbol."""
        return int(self._look_up(pa.array([END_TOKEN]))[0][0])

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Encode texts into the ``ENCODED_SCHEMA`` columns. Counts cover listed tokens only."""
        words, lengths = split_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_tokens = pa.concat_arrays(
            [dict_encoded.dictionary, pa.array([END_TOKEN], words.type)]
        )
        token_ids = np.insert(
            dict_encoded.indices.to_numpy(),
            np.cumsum(lengths),
            len(distinct_tokens) - 1,
        )
        lengths = lengths + 1
        symbols, counts = self._look_up(distinct_tokens)
        is_listed = (counts > 0)[token_ids]
        n_known = sum_segments(is_listed.astype(np.int64), lengths)
        unlisted_offsets = lengths_to_offsets(lengths - n_known).astype(np.int32)
        unlisted = distinct_tokens.take(token_ids[~is_listed])
        return {
            "n_tokens": lengths,
            "n_known": n_known,
            "log_counts": sum_segments(np.log10(counts + 1)[token_ids], lengths),
            "log_masses": sum_segments(
                np.log10(self.masses)[symbols][token_ids], lengths
            ),
            "symbols": build_binary_array(
                symbols[token_ids], lengths_to_offsets(lengths)
            ),
            "unlisted": pa.ListArray.from_arrays(unlisted_offsets, unlisted),
        }

    def _look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        indices = pc.index_in(tokens, self.listed).fill_null(-1).to_numpy()
        has_own_symbol = (indices >= 0) & (indices < self.own)
        slots = np.where(
            has_own_symbol, indices, self.own + _assign_token_groups(tokens, self.own)
        )
        return self.symbols[slots], np.append(self.counts, 0)[indices]
