"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct byte n-grams, up to a maximum size, shared by two texts, and is
normalised so that self-similarity is 1 (Ionescu et al., "Can characters reveal your native
language?", 2014). The regression is restricted to the span of a set of landmark texts (the Nyström
method), with one one-vs-rest output per language.

N-gram presence ignores frequency, so each text is split into short segments whose votes are summed.
This prevents a long foreign-language quotation from outweighing the surrounding text.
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
    hash_char_ngrams,
    iter_chunks,
    flatten_bytes,
    mask_non_letters,
    map_batches,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    sorted_distinct,
)
from macrotide.llm.samples import collect_balanced_sample

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NGRAM_SIZES = (1, 2, 3, 4)

_CHUNK_BYTES = 2 << 20
_SEGMENT_BYTES = 256

# Sized so that an n-gram hash and its segment index within a block pack into 32 bits.
_GRAM_BITS, _BLOCK_SEGMENTS = 24, 256

# Short texts are the hardest to classify, so augment the segments with excerpts of these lengths.
_EXCERPT_LENGTHS = (15, 40, 120, 250)

# Inverse temperature of the softmax that turns regression outputs (targets -1 and 1) into votes.
_SHARPNESS = 4.0


def _normalise_texts(texts: pa.Array) -> pa.Array:
    return mask_non_letters(pc.utf8_lower(texts))


def _extract_distinct_ngrams(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (segment index, n-gram hash) pairs as two parallel arrays."""
    segment_ids, ngrams = hash_char_ngrams(segments, _NGRAM_SIZES, _GRAM_BITS)
    packed_pairs = sorted_distinct((segment_ids << _GRAM_BITS) | ngrams)
    return packed_pairs >> _GRAM_BITS, packed_pairs & ((1 << _GRAM_BITS) - 1)


def _segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts evenly; return the segments, letter bytes per segment and segments per text."""
    data, offsets = flatten_bytes(_normalise_texts(texts))
    lengths = np.diff(offsets)
    segment_counts = lengths // _SEGMENT_BYTES + 1
    text_ids = lengths_to_segment_ids(segment_counts)
    boundaries = np.append(
        offsets[text_ids]
        + lengths[text_ids]
        * concat_ranges(0, segment_counts)
        // segment_counts[text_ids],
        len(data),
    )
    letter_bytes = sum_segments(
        (data != ord(" ")).astype(np.int16), np.diff(boundaries)
    )
    return build_binary_array(data, boundaries), letter_bytes, segment_counts


@dataclass(frozen=True)
class _GramTable:
    """A matrix with one row per n-gram, sorted by n-gram hash."""

    grams: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_landmarks(cls, texts: pa.Array) -> "_GramTable":
        """Build a table with one column per landmark, so :meth:`times` returns kernel values."""
        landmark_ngrams = [
            _extract_distinct_ngrams(texts.slice(row, 1))[1]
            for row in range(len(texts))
        ]
        vocabulary = sorted_distinct(np.concatenate(landmark_ngrams))
        rows = np.zeros((len(vocabulary), len(texts)), np.float32)
        for column, ngrams in enumerate(landmark_ngrams):
            rows[np.searchsorted(vocabulary, ngrams), column] = len(ngrams) ** -0.5
        return cls(vocabulary, rows)

    def times(self, segments: pa.Array) -> np.ndarray:
        """Multiply the segments' normalised n-gram presence matrix by this table, in blocks."""
        starts = range(0, len(segments), _BLOCK_SEGMENTS)
        blocks = (segments.slice(start, _BLOCK_SEGMENTS) for start in starts)
        return np.vstack(list(map(self._block_product, blocks)))

    def _block_product(self, segments: pa.Array) -> np.ndarray:
        segment_ids, ngrams = _extract_distinct_ngrams(segments)
        # Dictionary-encode so that only the n-grams present in this block get a column.
        encoded = pa.array(ngrams).dictionary_encode()
        block_ngrams = encoded.dictionary.to_numpy()
        presence = np.zeros((len(segments), len(block_ngrams)), np.float32)
        presence[segment_ids, encoded.indices.to_numpy()] = 1
        indices = np.searchsorted(self.grams, block_ngrams).clip(
            max=len(self.grams) - 1
        )
        rows = self.rows[indices] * (self.grams[indices] == block_ngrams)[:, None]
        return (
            presence
            @ rows
            / np.sqrt(np.bincount(segment_ids, minlength=len(segments)))[:, None]
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """The trained languages and the landmark n-gram table premultiplied by the coefficients."""

    languages: tuple[str, ...]
    table: _GramTable | None

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's predicted language and that language's share of the votes."""
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        if self.table is not None and has_letters.any():
            segments, letter_bytes, segment_counts = _segments(
                texts.filter(has_letters)
            )
            outputs = self.table.times(segments)
            exp_outputs = np.exp(
                _SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
            )
            votes = sum_segments(
                exp_outputs * (letter_bytes / exp_outputs.sum(axis=1))[:, None],
                segment_counts,
            )
            label_ids[has_letters], scores[has_letters] = votes.argmax(
                axis=1
            ), votes.max(axis=1) / votes.sum(axis=1)
        return labels.take(label_ids), pa.array(scores)


def _build_training_samples(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return all segments with letters plus random excerpts, and each one's source text index."""
    segments, letter_bytes, segment_counts = _segments(pa.array(texts))
    samples = [segments.filter(letter_bytes > 0)]
    text_ids = [lengths_to_segment_ids(segment_counts)[letter_bytes > 0]]
    rng = np.random.default_rng(0)
    for length in _EXCERPT_LENGTHS:
        starts = rng.integers([max(1, len(text) - length) for text in texts])
        excerpts = [text[start : start + length] for text, start in zip(texts, starts)]
        samples.append(_normalise_texts(pa.array(excerpts)).view(pa.binary()))
        text_ids.append(np.arange(len(texts)))
    return pa.concat_arrays(samples), np.concatenate(text_ids)


def _fit(
    texts: list[str], label_ids: np.ndarray, n_landmarks: int, ridge: float
) -> _GramTable:
    n_languages = label_ids.max() + 1
    per_language = max(1, n_landmarks // n_languages)
    landmark_ids = np.concatenate(
        [np.flatnonzero(label_ids == n)[:per_language] for n in range(n_languages)]
    )
    landmark_texts = _normalise_texts(
        pa.array([texts[index] for index in landmark_ids])
    )
    table = _GramTable.of_landmarks(landmark_texts)

    samples, text_ids = _build_training_samples(texts)
    targets = 2 * np.eye(n_languages)[label_ids] - 1
    normal_matrix = ridge * table.times(landmark_texts) + 1e-6 * np.eye(
        len(landmark_ids)
    )
    moments = np.zeros((len(landmark_ids), n_languages))
    for start in range(0, len(samples), _BLOCK_SEGMENTS):
        kernel = table.times(samples.slice(start, _BLOCK_SEGMENTS))
        normal_matrix += kernel.T @ kernel
        moments += kernel.T @ targets[text_ids[start : start + _BLOCK_SEGMENTS]]
    coefficients = np.linalg.solve(normal_matrix, moments)
    return _GramTable(table.grams, table.rows @ coefficients.astype(np.float32))


def train_language_classifier(
    documents: DataFrame,
    n_landmarks: int = 384,
    ridge: float = 0.1,
    max_documents: int = 2000,
    max_bytes: int = 8 << 20,
) -> LanguageClassifier:
    """Train a classifier to predict ``lang`` from ``text``.

    The training sample is capped at ``max_documents`` and ``max_bytes``. Both the sample and the
    landmarks are balanced across languages, and each sampled text is used in full. Rows with a null
    language or no letters are ignored; if none remain, every text is classified as undetermined.
    """
    text_with_letters = F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text"))
    examples_df = documents.select(
        F.col("lang").alias("label"), text_with_letters.alias("text")
    )
    sample = collect_balanced_sample(examples_df, max_documents, max_bytes)
    if not len(sample):
        return LanguageClassifier((), None)
    languages, label_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    table = _fit(sample["text"].to_pylist(), label_ids, n_landmarks, ridge)
    return LanguageClassifier(tuple(languages), table)


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the fraction of ``text`` in that language.

    Returns one row per input row, including duplicates. Null texts and texts without letters are
    labelled ``und`` with score 0. Ties are broken alphabetically.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            languages, scores = classifier.predict(chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": languages, "score": scores}
            )

    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts_df, predict_batches, "doc_id long, lang_pred string, score double"
    )
