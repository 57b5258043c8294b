"""A bidirectional GRU with attention pooling that classifies windows of words.

Each word's input is its own embedding concatenated with the sum of its character n-gram embeddings,
so inflected and misspelt forms resemble the known ones. Both kinds of feature are keyed by a 32-bit
hash and share one embedding table, whose last row stays zero for out-of-vocabulary features.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macrotide.llm.batches import (
    hash_char_ngrams,
    hash_strings,
    mask_non_letters,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    sorted_distinct,
    split_words,
)
from macrotide.llm.gru import GruForwardPass, Weights, random_weights

_NGRAM_SIZES = (4, 5, 6, 8)
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 256, 8192
_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class NetworkConfig:
    """Window size and stride in words, embedding dimension, and hidden units per direction."""

    window: int = 32
    stride: int = 24
    embedding: int = 8
    units: int = 12


@dataclass(frozen=True)
class Spellings:
    """Embedding table indices for a set of distinct words and their character n-grams."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, features: np.ndarray | None
    ) -> tuple["Spellings", np.ndarray]:
        """Return the encoded words and the feature vocabulary, built from the words if not given."""
        word_ids, ngram_hashes = hash_char_ngrams(words, _NGRAM_SIZES, 32)
        hashes = np.concatenate([hash_strings(words).astype(np.uint32), ngram_hashes])
        if features is None:
            features = sorted_distinct(hashes)
            rows = np.searchsorted(features, hashes).astype(np.int32)
        else:
            rows = (
                pc.index_in(hashes, pa.array(features))
                .fill_null(len(features))
                .to_numpy()
            )
        return (
            cls(
                *np.split(rows, [len(words)]),
                np.bincount(word_ids, minlength=len(words))
            ),
            features,
        )

    def take(self, word_ids: np.ndarray) -> "Spellings":
        """Return the subset for the given word indices."""
        counts = self.gram_counts[word_ids]
        ngram_indices = concat_ranges(
            lengths_to_offsets(self.gram_counts)[word_ids], counts
        )
        return Spellings(
            self.word_rows[word_ids], self.gram_rows[ngram_indices], counts
        )

    def embed(self, table: np.ndarray) -> np.ndarray:
        """Return one input vector per word."""
        split_points = np.arange(_WORDS_AT_ONCE, len(self.word_rows), _WORDS_AT_ONCE)
        row_batches = np.split(
            self.gram_rows, lengths_to_offsets(self.gram_counts)[split_points]
        )
        batches = zip(row_batches, np.split(self.gram_counts, split_points))
        ngram_sums = [
            sum_segments(table.take(rows, axis=0), counts) for rows, counts in batches
        ]
        return np.hstack([table.take(self.word_rows, axis=0), np.vstack(ngram_sums)])


class TextWindows:
    """Overlapping windows that cover every word in a batch of texts.

    ``words`` (time x windows) indexes into ``spellings``. Each text has ``counts`` windows, at least
    one. The last is aligned to the end of the text, and short texts are padded with the empty word.
    """

    def __init__(
        self, texts: pa.Array, config: NetworkConfig, features: np.ndarray | None = None
    ) -> None:
        words, self.lengths = split_words(
            mask_non_letters(pc.utf8_lower(texts), keep_digits=True)
        )
        encoded = pa.concat_arrays(
            [words, pa.array([""], words.type)]
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        self.running_words = word_ids[:-1]
        self.spellings, self.features = Spellings.of(encoded.dictionary, features)
        last_start = np.maximum(self.lengths - config.window, 0)
        self.counts = 1 - (-last_start // config.stride)
        self.text = lengths_to_segment_ids(self.counts)
        start = np.minimum(
            concat_ranges(0, self.counts) * config.stride, last_start[self.text]
        )
        positions = start + np.arange(config.window)[:, None]
        in_bounds = positions < self.lengths[self.text]
        self.words = word_ids[
            np.where(
                in_bounds, lengths_to_offsets(self.lengths)[self.text] + positions, -1
            )
        ]


def initial_weights(
    config: NetworkConfig, num_features: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights so that every window's logit is zero and a text takes its maximum logit."""
    input_size = 2 * config.embedding
    hidden_size = config.units
    return {
        "table": np.zeros((num_features + 1, config.embedding), np.float32),
        "input": random_weights(rng, input_size**-0.5, 2, 3, input_size, hidden_size),
        "bias": np.zeros((2, 3, 1, hidden_size), np.float32),
        "recurrent": random_weights(
            rng, 0.5 * hidden_size**-0.5, 2, 3, hidden_size, hidden_size
        ),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": np.zeros(2 * hidden_size, np.float32),
        "offset": np.zeros(1, np.float32),
        "pooling": np.array([1.0, 0.0, 0.0, 0.0]),
    }


class ForwardPass:
    """Computes window ``logits``; ``word_ids`` (time x windows) indexes the input ``vectors``."""

    def __init__(
        self, weights: Weights, vectors: np.ndarray, word_ids: np.ndarray
    ) -> None:
        num_steps, num_windows = word_ids.shape
        initial_state = np.zeros(
            (num_windows, weights["recurrent"].shape[-1]), vectors.dtype
        )
        projected = vectors @ weights["input"] + weights["bias"]
        self._runs = [
            GruForwardPass(
                table.take(word_ids[order].ravel(), axis=1),
                recurrent,
                [num_windows] * num_steps,
                initial_state,
            )
            for table, recurrent, order in zip(
                projected, weights["recurrent"], _DIRECTIONS
            )
        ]
        direction_outputs = [
            run.outputs.reshape(num_steps, num_windows, -1)[order]
            for run, order in zip(self._runs, _DIRECTIONS)
        ]
        self._weights = weights
        self._vectors = vectors
        self._words = word_ids
        self._states = np.concatenate(direction_outputs, axis=2)
        attention_scores = self._states @ weights["attention"]
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so it may be applied before the states are pooled.
        self._votes = self._states @ weights["output"] + weights["offset"]
        self.logits = (self._attention * self._votes).sum(axis=0)

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the weights (except the embedding table) and the input vectors."""
        weights = self._weights
        grad_step_logits = grad_logits * self._attention
        grad_attention_scores = grad_step_logits * (self._votes - self.logits)
        grad_states = grad_step_logits[..., None] * weights["output"]
        grad_states += grad_attention_scores[..., None] * weights["attention"]
        grads = {
            name: np.empty_like(weights[name])
            for name in ("input", "bias", "recurrent")
        }
        grad_vectors = np.zeros_like(self._vectors)
        for direction, (grad_hidden, order) in enumerate(
            zip(np.split(grad_states, 2, axis=2), _DIRECTIONS)
        ):
            word_ids = self._words[order].ravel()
            grad_outputs = grad_hidden[order].reshape(len(word_ids), -1)
            grad_inputs, grads["recurrent"][direction] = self._runs[
                direction
            ].gradients(grad_outputs)
            grads["input"][direction] = self._vectors[word_ids].T @ grad_inputs
            grads["bias"][direction] = grad_inputs.sum(axis=1, keepdims=True)
            np.add.at(
                grad_vectors,
                word_ids,
                (grad_inputs @ weights["input"][direction].mT).sum(axis=0),
            )
        grads["attention"] = np.tensordot(grad_attention_scores, self._states)
        grads["output"] = np.tensordot(grad_step_logits, self._states)
        grads["offset"] = grad_logits.sum(keepdims=True)
        return grads, grad_vectors


def compute_window_logits(weights: Weights, windows: TextWindows) -> np.ndarray:
    """Return the logit of every window, computed in batches."""
    vectors = windows.spellings.embed(weights["table"])
    logits = []
    for start in range(0, windows.words.shape[1], _WINDOWS_AT_ONCE):
        batch = windows.words[:, start : start + _WINDOWS_AT_ONCE]
        unique_ids, batch_word_ids = np.unique(batch, return_inverse=True)
        logits.append(ForwardPass(weights, vectors[unique_ids], batch_word_ids).logits)
    return np.concatenate(logits)


def probability(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
