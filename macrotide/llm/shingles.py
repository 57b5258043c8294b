"""Shingle-based Jaccard similarity for sketching and comparing batches of near-duplicate texts."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from macrotide.llm.batches import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    hash_strings,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    sorted_distinct,
    split_words,
)
from macrotide.llm.setsketch import SetSketch

# Shingle hashes leave the high bits free for a text index below ``MAX_TEXTS_PER_CHUNK``.
_HASH_BITS = np.uint64(54)
MAX_TEXTS_PER_CHUNK = 1 << 10

# Skip exact comparison only if a pair's estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


def _encode_shingles(
    word_codes: np.ndarray, word_counts: np.ndarray, size: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word codes into shingle codes and return them with each shingle's text index."""
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - size + 1, 1))
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)
    codes = word_codes[starts]
    for offset in range(1, size):
        codes = combine(
            codes,
            (word_codes.take(starts + offset, mode="clip") + 1)
            * (offset < text_lengths),
        )
    return codes, lengths_to_segment_ids(shingle_counts)


class _ExactShingleSets:
    """Shingle sets for a batch of texts, dictionary-encoded rather than hashed for exact counts."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        words, word_counts = split_words(texts)
        radix = len(words) + 1

        def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.unique(left * radix + right, return_inverse=True)[1]

        word_codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        codes, text_idx = _encode_shingles(word_codes, word_counts, size, encode_pairs)
        text_idx, self._members = np.divmod(
            sorted_distinct(text_idx * radix + codes), radix
        )
        self.sizes = np.bincount(text_idx, minlength=len(texts))
        self._offsets = lengths_to_offsets(self.sizes)
        self._marks = np.zeros(radix, np.int32)

    def overlaps(self, index: int, candidates: np.ndarray) -> np.ndarray:
        shingles = self._members[self._offsets[index] : self._offsets[index + 1]]
        self._marks[shingles] = 1
        is_shared = self._marks[
            self._members[
                concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._marks[shingles] = 0
        return sum_segments(is_shared, self.sizes[candidates]).astype(np.int64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Candidate pairs come from LSH banding: their sketches must match on all ``band_registers``
    registers in at least one of ``bands`` bands. With the defaults, the false negative rate is
    about 3e-6 at exactly 80% similarity and 2e-9 at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_registers: int = 6

    @property
    def _sketcher(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct shingle counts and registers for up to ``MAX_TEXTS_PER_CHUNK`` texts."""
        words, word_counts = split_words(texts)
        codes, text_idx = _encode_shingles(
            hash_strings(words),
            word_counts,
            self.shingle_words,
            lambda a, b: splitmix64(a * GOLDEN_RATIO_64 + b),
        )
        mask = (np.uint64(1) << _HASH_BITS) - np.uint64(1)
        distinct_keys = sorted_distinct(
            (text_idx.astype(np.uint64) << _HASH_BITS) | (codes & mask)
        )
        sizes = np.bincount(
            (distinct_keys >> _HASH_BITS).astype(np.int64), minlength=len(texts)
        )
        return sizes, self._sketcher.of_sets(distinct_keys & mask, sizes)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Merge the cluster labels of near-duplicates, returning ``label`` and ``merged_into``.

        Each ``active`` text is compared with the rest of the tile, or only with the other ``block``
        if the tile has two. Pairs that already share a label are skipped. The remaining pairs are
        pruned by set size and sketch estimate, then verified against the exact shingle sets.
        """
        tile = tile.sort_by([("active", "descending"), ("label", "ascending")])
        is_active = tile["active"].to_numpy()
        block = tile["block"].to_numpy()
        old_labels = tile["label"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        registers, _ = flatten_bytes(tile["registers"].combine_chunks())
        registers = registers.view("<u2").reshape(len(tile), -1)
        is_diagonal = tile["first_block"][0] == tile["second_block"][0]
        threshold = self.percent / 100
        min_estimate = threshold - _STANDARD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / registers.shape[1]
        )

        labels, shingle_sets = old_labels.copy(), None
        for i in np.flatnonzero(is_active):
            is_candidate = (labels != labels[i]) & (is_diagonal | (block != block[i]))
            min_sizes = np.minimum(sizes, sizes[i])
            max_sizes = np.maximum(sizes, sizes[i])
            is_candidate &= 100 * min_sizes >= self.percent * max_sizes
            candidates = i + np.flatnonzero(is_candidate[i:])
            estimates = self._sketcher.similarity(
                registers[i], sizes[i], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= min_estimate - 1e-9]
            if len(candidates):
                shingle_sets = shingle_sets or _ExactShingleSets(
                    tile["text"].combine_chunks(), self.shingle_words
                )
                intersection = shingle_sets.overlaps(i, candidates)
                union = (
                    shingle_sets.sizes[i]
                    + shingle_sets.sizes[candidates]
                    - intersection
                )
                matches = candidates[100 * intersection >= self.percent * union]
                labels[np.isin(labels, labels[matches])] = labels[i]
        changed_labels, first_idx = np.unique(
            old_labels[labels != old_labels], return_index=True
        )
        return pa.table(
            {
                "label": changed_labels,
                "merged_into": labels[labels != old_labels][first_idx],
            }
        )
