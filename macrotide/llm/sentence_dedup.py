"""Corpus-wide deduplication of repeated passages using sliding windows of sentences.

Every run of consecutive sentences that is long enough to rule out a chance match is hashed to 128
bits. The hashes are joined across the corpus, and all occurrences but the first are removed.

A passage may also start and end mid-sentence, so every duplicate window of ``passage_words`` words
is removed too. To avoid emitting one row per word, each window is assigned an anchor (a minimizer:
the minimum hash of its word n-grams), and adjacent windows with the same anchor are hashed together
as a stretch. Identical windows have identical anchors, so either their stretches also match and are
removed like any other span, or the anchor maps to multiple distinct stretches. Windows are hashed
individually only in the latter case.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    GOLDEN_RATIO_64,
    build_binary_array,
    iter_chunks,
    flatten_bytes,
    hash_strings,
    map_batches,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sorted_distinct,
)
from macrotide.llm.spans import merge_spans
from macrotide.llm.tables import DOCUMENT_KEY, select_keyed_rows, select_keyed_texts
from macrotide.operators.joins import join_lookup
from macrotide.scratch import materialize

_CHUNK_BYTES = 2 << 20
# Window hashing can emit one row per word, so it uses smaller chunks.
_WINDOW_CHUNK_BYTES = 512 << 10
_SPAN_KEY = ("high_hash", "low_hash")
_LOCATION_COLUMNS = (*DOCUMENT_KEY, "start", "end")
_SPAN_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in (*DOCUMENT_KEY, *_SPAN_KEY, "start", "end")),
        "again boolean",
    ]
)
_MAX_DOC_ID = 2**63 - 1

# A pair of (text index of each span, span columns by name).
_HashedSpans = tuple[np.ndarray, dict[str, np.ndarray]]


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _build_uppercase_table() -> np.ndarray:
    """Build a lookup table, indexed by a word's first two bytes, that flags capitalised words."""
    table = np.zeros((256, 256), bool)
    for letter in filter(str.isupper, map(chr, range(0x800))):
        table[tuple(letter.encode())] = True
    return table


_IS_SPACE = _build_byte_mask(b" \t\n\v\f\r")
_IS_SENTENCE_TERMINATOR = _build_byte_mask(b".!?")
_IS_CLOSING_PUNCTUATION = _build_byte_mask(b"\"')]")
_IS_UPPERCASE = _build_uppercase_table()


class _WordIndex:
    """Word boundaries for a batch of texts, with words indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_bytes(texts)
        # Surround each text with newlines so words and sentences never cross text boundaries.
        self.data = np.insert(data, offsets, ord("\n"))
        self.offsets = offsets + np.arange(len(offsets)) + 1
        is_space = _IS_SPACE[self.data]
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text = lengths_to_segment_ids(
            np.diff(np.searchsorted(self.starts, self.offsets))
        )
        self.letters = self.data[~is_space]
        self.letters_before = lengths_to_offsets(self.ends - self.starts)

    def hash_runs(self, start_idx: np.ndarray, end_idx: np.ndarray) -> _HashedSpans:
        """Return the hash and byte range of each word range ``[start_idx, end_idx)``.

        Word ranges must be in text order. Byte ranges include trailing whitespace.
        """
        content = self.letters.tobytes()
        text_idx = self.text[start_idx]
        ranges = zip(
            self.letters_before[start_idx].tolist(),
            self.letters_before[end_idx].tolist(),
        )
        digests = b"".join(
            [xxhash.xxh3_128_digest(content[start:end]) for start, end in ranges]
        )
        hashes = np.frombuffer(digests, np.int64).reshape(-1, 2)
        word_offsets = np.append(self.starts, len(self.data))
        return text_idx, {
            "high_hash": hashes[:, 0],
            "low_hash": hashes[:, 1],
            "start": word_offsets[start_idx] - self.offsets[text_idx],
            "end": np.minimum(word_offsets[end_idx], self.offsets[text_idx + 1] - 1)
            - self.offsets[text_idx],
            "again": _is_repeat_within_text(text_idx, hashes),
        }


@dataclass(frozen=True)
class SpanRules:
    """Rules for splitting text into sentences and spans. Span comparison ignores whitespace.

    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``, optionally
    followed by a quote or bracket. Pasted text often lacks preceding punctuation, so with
    ``capital_opens`` a capitalised word after an uncapitalised one also starts a sentence.

    A span is a minimal run of at least ``sentences`` sentences and ``min_words`` words. Fewer
    sentences qualify if they contain ``enough_words`` words. Any ``passage_words`` consecutive
    words also form a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    capital_opens: bool = True
    passage_words: int = 50

    def hash_sentences(self, words: _WordIndex) -> _HashedSpans:
        """Hash the spans that consist of whole sentences."""
        sentence_starts = np.flatnonzero(
            self._opens_sentence(words.data, words.starts, words.ends)
        )
        sentence_offsets = np.append(sentence_starts, len(words.starts))
        start_idx, end_idx = self._runs(sentence_offsets, words.text[sentence_starts])
        return words.hash_runs(sentence_offsets[start_idx], sentence_offsets[end_idx])

    def hash_stretches(self, words: _WordIndex) -> _HashedSpans:
        """Hash each run of consecutive windows anchored on the same n-gram occurrence."""
        width = self.passage_words
        ngram_size = max(1, self.passage_words // 3)
        word_hashes = hash_strings(
            build_binary_array(words.letters, words.letters_before)
        )
        ngram_hashes = _rolling_reduce(
            word_hashes,
            ngram_size,
            lambda left, right: splitmix64(left * GOLDEN_RATIO_64 + right),
        )
        anchors = _rolling_reduce(ngram_hashes, width - ngram_size + 1, np.minimum)
        window_starts = np.flatnonzero(
            words.text[: len(anchors)] == words.text[width - 1 :]
        )
        anchors = anchors[window_starts]

        # A stretch also ends when its anchor leaves the window, even if an equal n-gram takes over.
        anchor_expires = ngram_hashes[window_starts] == anchors
        is_start = np.ones(len(window_starts), bool)
        is_start[1:] = (
            (np.diff(words.text[window_starts]) > 0)
            | (np.diff(anchors) != 0)
            | anchor_expires[:-1]
        )
        text_idx, columns = words.hash_runs(
            window_starts[is_start], window_starts[np.roll(is_start, -1)] + width
        )
        return text_idx, columns | {"anchor": anchors[is_start].view(np.int64)}

    def hash_windows(self, words: _WordIndex, byte_ranges: pa.Array) -> _HashedSpans:
        """Hash every window contained in one of its text's sorted, disjoint ``byte_ranges``."""
        spans = byte_ranges.flatten()
        text_offsets = words.offsets[pc.list_parent_indices(byte_ranges).to_numpy()]
        start_idx, end_idx = (
            np.searchsorted(words.starts, text_offsets + spans.field(bound).to_numpy())
            for bound in ("start", "end")
        )
        window_starts = concat_ranges(
            start_idx, end_idx - start_idx - self.passage_words + 1
        )
        return words.hash_runs(window_starts, window_starts + self.passage_words)

    def _opens_sentence(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        is_start = np.zeros(len(starts) + 1, bool)
        last_byte = data[ends - 1]
        prev_byte = data[ends - 2]
        is_start[1:] = _IS_SENTENCE_TERMINATOR[last_byte] | (
            _IS_CLOSING_PUNCTUATION[last_byte] & _IS_SENTENCE_TERMINATOR[prev_byte]
        )
        is_start[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = True
        if self.capital_opens:
            is_capitalised = _IS_UPPERCASE[data[starts], data[starts + 1]]
            is_start[1:-1] |= is_capitalised[1:] & ~is_capitalised[:-1]
        return is_start[:-1]

    def _runs(
        self, sentence_offsets: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index ranges of the spans that start or end at each sentence.

        Together they cover every sentence of any repeated run that contains a span.
        """
        sentence_idx = np.arange(len(text_idx))

        def find_ends(n_words: int) -> np.ndarray:
            return np.searchsorted(sentence_offsets, sentence_offsets[:-1] + n_words)

        def find_starts(n_words: int) -> np.ndarray:
            return (
                np.searchsorted(
                    sentence_offsets, sentence_offsets[1:] - n_words, "right"
                )
                - 1
            )

        ends = np.maximum(sentence_idx + self.sentences, find_ends(self.min_words))
        ends = np.concatenate(
            [np.minimum(ends, find_ends(self.enough_words)), sentence_idx + 1]
        )
        starts = np.minimum(
            sentence_idx + 1 - self.sentences, find_starts(self.min_words)
        )
        starts = np.concatenate(
            [sentence_idx, np.maximum(starts, find_starts(self.enough_words))]
        )
        is_valid = (starts >= 0) & (ends <= len(text_idx))
        is_valid[is_valid] = text_idx[starts[is_valid]] == text_idx[ends[is_valid] - 1]
        radix = len(text_idx) + 1
        return np.divmod(
            sorted_distinct(starts[is_valid] * radix + ends[is_valid]), radix
        )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves, which may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _is_repeat_within_text(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the spans that duplicate an earlier span in the same text."""
    order = np.argsort(hashes[:, 0], kind="stable")
    current, previous = order[1:], order[:-1]
    is_repeat = np.zeros(len(text_idx), bool)
    is_repeat[current] = (hashes[current] == hashes[previous]).all(axis=1) & (
        text_idx[current] == text_idx[previous]
    )
    return is_repeat


def _build_span_batch(
    chunk: pa.RecordBatch, hashed_spans: _HashedSpans
) -> pa.RecordBatch:
    text_idx, columns = hashed_spans
    return pa.record_batch(
        {name: chunk[name].take(text_idx) for name in DOCUMENT_KEY} | columns
    )


def _extract_spans(texts: DataFrame, rules: SpanRules) -> DataFrame:
    """Extract all sentence spans (with a null ``anchor``) and all stretches."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            words = _WordIndex(chunk["text"])
            sentence_spans = _build_span_batch(chunk, rules.hash_sentences(words))
            yield sentence_spans.append_column(
                "anchor", pa.nulls(len(sentence_spans), pa.int64())
            )
            yield _build_span_batch(chunk, rules.hash_stretches(words))

    return map_batches(texts, hash_spans, f"{_SPAN_SCHEMA}, anchor long")


def _extract_candidate_windows(
    texts: DataFrame, spans: DataFrame, rules: SpanRules
) -> DataFrame:
    """Extract the windows of every stretch whose anchor maps to multiple distinct hashes."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _WINDOW_CHUNK_BYTES):
            yield _build_span_batch(
                chunk, rules.hash_windows(_WordIndex(chunk["text"]), chunk["spans"])
            )

    stretches = spans.where(F.col("anchor").isNotNull())
    high_differs, low_differs = (F.min(name) < F.max(name) for name in _SPAN_KEY)
    anchors = stretches.groupBy("anchor").agg(
        (high_differs | low_differs).alias("unequal")
    )
    ambiguous_anchors = materialize(anchors.where("unequal").select("anchor"))
    locations = (
        join_lookup(stretches, ambiguous_anchors, ["anchor"], "semi")
        .select(*_LOCATION_COLUMNS)
        .distinct()
    )
    candidate_spans = materialize(merge_spans(locations, DOCUMENT_KEY).drop("covered"))
    candidate_texts = join_lookup(
        texts, candidate_spans, DOCUMENT_KEY, "inner", nulls_equal=True
    )
    return map_batches(candidate_texts, hash_windows, _SPAN_SCHEMA)


def _find_duplicate_occurrences(spans: DataFrame) -> DataFrame:
    """Return the location of every occurrence of each span except the first."""
    sort_key = F.coalesce("doc_id", F.lit(_MAX_DOC_ID))
    first_in_text = spans.where(~F.col("again"))
    doc_id_bounds = first_in_text.groupBy(*_SPAN_KEY).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    shared_hashes = materialize(
        doc_id_bounds.where(F.col("first") < F.col("last")).drop("last")
    )
    duplicates = join_lookup(first_in_text, shared_hashes, _SPAN_KEY, "inner").where(
        sort_key > F.col("first")
    )
    return (
        duplicates.drop("first")
        .unionByName(spans.where("again"))
        .select(*_LOCATION_COLUMNS)
    )


def find_repeated_spans(
    documents: DataFrame, rules: SpanRules = SpanRules()
) -> DataFrame:
    """Find the byte ranges of each ``text`` that duplicate an earlier passage in the corpus.

    Earlier means a lower ``doc_id`` (nulls last) or a lower offset in the same text. Rows with the
    same id are tied. Returns ``doc_id``, ``text_hash``, ``spans`` and the number of bytes
    ``covered`` for each document that has such ranges.
    """
    texts = select_keyed_texts(documents).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    spans = materialize(_extract_spans(texts, rules))
    windows = materialize(_extract_candidate_windows(texts, spans, rules))
    # Deduplicate so each span appears once per document, even if input rows are duplicated.
    return merge_spans(
        _find_duplicate_occurrences(spans)
        .union(_find_duplicate_occurrences(windows))
        .distinct(),
        DOCUMENT_KEY,
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    text_bytes = text.cast("binary")

    def get_preceding_segment(span: Column, index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        segment = F.substring(text_bytes, start + 1, span["start"] - start).cast(
            "string"
        )
        span_ends_line = F.substring(text_bytes, span["end"], 1) == F.lit(b"\n")
        with_newline = F.concat(F.rtrim(segment), F.lit("\n"))
        return F.when(span_ends_line & segment.endswith(" "), with_newline).otherwise(
            segment
        )

    head = F.array_join(F.transform(spans, get_preceding_segment), "")
    tail = F.substr(text_bytes, F.element_at(spans, -1)["end"] + 1).cast("string")
    return F.when(tail == "", F.rtrim(head, F.lit(" \t\r\n"))).otherwise(
        F.concat(head, tail)
    )


def remove_repeated_spans(
    documents: DataFrame, rules: SpanRules = SpanRules()
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all rows and columns.

    Texts without duplicate spans, including null and empty ones, are unchanged. A fully duplicated
    text becomes empty. Rows with the same id and text get the same result.
    """
    duplicate_spans = materialize(find_repeated_spans(documents, rules).drop("covered"))
    joined = join_lookup(
        select_keyed_rows(documents), duplicate_spans, DOCUMENT_KEY, nulls_equal=True
    )
    text = F.col("document.text")
    spans = F.col("spans")
    deduplicated_text = F.when(spans.isNull(), text).otherwise(
        _remove_spans(text, spans)
    )
    document = F.col("document").withField("text", deduplicated_text)
    return joined.select(document.alias("document")).select("document.*")
