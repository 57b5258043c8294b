"""Scoring whole texts for toxicity from all their overlapping windows.

Labels are given for documents, not windows. Training therefore alternates between picking the most
suspect windows of each document and learning from those, together with other windows of clean
documents, all of which must be clean. A text is as toxic as its worst window, corrected for how
many and what share of its windows are toxic as far as the labels call for that.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    iter_chunks,
    map_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    sorted_distinct,
)
from macrotide.llm.gru import Adam, Weights
from macrotide.llm.samples import collect_balanced_sample, bottom_k_per_label
from macrotide.llm.tables import select_keyed_texts, exclude_documents
from macrotide.llm.toxicity_evidence import compute_feature_evidence
from macrotide.llm.toxicity_network import (
    ForwardPass,
    NetworkConfig,
    Spellings,
    TextWindows,
    initial_weights,
    probability,
    compute_window_logits,
)
from macrotide.scratch import materialize

THRESHOLD = 0.7

_CHUNK_BYTES = 2 << 20
_PASSES, _STEPS_PER_PASS = 2, 100
_WINDOWS_PER_KIND, _ECHOES = 32, 4
_RATE, _TABLE_RATE = 0.01, 0.02

# The assumed chance that a clean text is labelled toxic. Such texts then teach the network little.
_LABEL_NOISE_RATE = 0.05

# Most embeddings never move farther from zero than this, and are left out of the model.
_NEGLIGIBLE_THRESHOLD = 1e-5

# How strongly the pooling of windows is drawn towards taking the worst one alone.
_POOLING_PRIOR = 0.1

# Where the first dimension of a clearly toxic word's embedding starts.
_EVIDENCE_SCALE = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, and the hashes of the features that it has embeddings for."""

    shape: NetworkConfig
    features: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability that it is toxic."""
        summaries = _compute_pooling_features(
            self.weights, TextWindows(texts, self.shape, self.features)
        )
        return probability(summaries @ self.weights["pooling"])


def _compute_pooling_features(weights: Weights, windows: TextWindows) -> np.ndarray:
    """Per text: the worst window's logit, the log number and the share of toxic windows, and 1."""
    logits = compute_window_logits(weights, windows).astype(np.float64)
    worst = np.maximum.reduceat(logits, lengths_to_offsets(windows.counts)[:-1])
    expected = sum_segments(probability(logits), windows.counts)
    return np.stack(
        [worst, np.log1p(expected), expected / windows.counts, np.ones_like(worst)], 1
    )


def _loss_gradient(logits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The gradient of the cross-entropy of labels of which some toxic ones are false."""
    chance = probability(logits)
    deserved = chance / (chance + _LABEL_NOISE_RATE * (1 - chance))
    return chance - toxic * deserved


def _fit_pooling(
    summaries: np.ndarray, toxic: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Logistic regression in which more toxic windows can only raise a score."""
    fitted = {"pooling": prior.copy()}
    optimiser = Adam(fitted)
    pooling = fitted["pooling"]
    for rate in np.linspace(0.1, 0, 1000):
        gradient = _loss_gradient(summaries @ pooling, toxic) @ summaries
        optimiser.step({"pooling": gradient + _POOLING_PRIOR * (pooling - prior)}, rate)
        pooling[:-1] = pooling[:-1].clip(min=0)
    return pooling


def _train_step(
    weights: Weights,
    optimiser: Adam,
    spellings: Spellings,
    words: np.ndarray,
    toxic: np.ndarray,
) -> None:
    """One gradient step on the cross-entropy of some windows of ``words``."""
    distinct, words = np.unique(words, return_inverse=True)
    spellings = spellings.take(distinct)
    judgement = ForwardPass(weights, spellings.embed(weights["table"]), words)
    gradients, of_vectors = judgement.gradients(
        _loss_gradient(judgement.logits, toxic) / len(toxic)
    )
    optimiser.step(gradients, _RATE)
    # Plain descent moves rare features little, where Adam would learn single documents by heart.
    of_words, of_grams = np.split(_TABLE_RATE * of_vectors, 2, axis=1)
    np.subtract.at(weights["table"], spellings.word_rows, of_words)
    np.subtract.at(
        weights["table"],
        spellings.gram_rows,
        of_grams[lengths_to_segment_ids(spellings.gram_counts)],
    )


def _compute_sampling_weights(
    suspicion: np.ndarray, windows: TextWindows, among: np.ndarray
) -> np.ndarray:
    """The odds of drawing one of some texts, and then a window half as suspect as its worst."""
    worst = np.maximum.reduceat(suspicion, lengths_to_offsets(windows.counts)[:-1])
    is_suspect = (2 * suspicion >= worst[windows.text]).astype(np.float64)
    return is_suspect * (among / sum_segments(is_suspect, windows.counts))[windows.text]


def _fit(texts: pa.Array, toxic: np.ndarray, shape: NetworkConfig) -> ToxicityModel:
    random = np.random.default_rng(0)
    windows = TextWindows(texts, shape)
    pa.default_memory_pool().release_unused()
    weights = initial_weights(shape, len(windows.features), random)
    if toxic.all() or not toxic.any():
        return ToxicityModel(shape, windows.features, weights)
    weights["table"][:, 0] = _EVIDENCE_SCALE * compute_feature_evidence(windows, toxic)
    evidence = windows.spellings.embed(weights["table"]).sum(axis=1)
    suspicion, is_clean = evidence[windows.words].max(axis=0), ~toxic[windows.text]
    # A harmless word stays harmless however often it is repeated, even if it looks a little rude.
    clean_words = sorted_distinct(windows.words[:, is_clean].ravel())
    lookalike = 1e-6 + evidence[clean_words] * (
        evidence[clean_words] < _EVIDENCE_SCALE / 4
    )

    optimiser = Adam(weights)
    size = (_STEPS_PER_PASS, _WINDOWS_PER_KIND)
    for done in range(_PASSES):
        if done:
            suspicion = probability(compute_window_logits(weights, windows))
        kinds = [
            *(
                _compute_sampling_weights(suspicion, windows, among)
                for among in (toxic, ~toxic)
            ),
            is_clean,
        ]
        draws = np.hstack(
            [random.choice(len(kind), size, p=kind / kind.sum()) for kind in kinds]
        )
        echoes = random.choice(
            clean_words, (len(draws), _ECHOES), p=lookalike / lookalike.sum()
        )
        for chosen, echoed in zip(draws, echoes):
            words = np.hstack(
                [windows.words[:, chosen], np.tile(echoed, (shape.window, 1))]
            )
            is_toxic = np.arange(words.shape[1]) < _WINDOWS_PER_KIND
            _train_step(weights, optimiser, windows.spellings, words, is_toxic)
    weights["pooling"] = _fit_pooling(
        _compute_pooling_features(weights, windows), toxic, weights["pooling"]
    )
    moved = np.flatnonzero(np.abs(weights["table"]).max(axis=1) > _NEGLIGIBLE_THRESHOLD)
    weights["table"] = weights["table"][np.append(moved, -1)]
    return ToxicityModel(shape, windows.features[moved], weights)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    shape: NetworkConfig = NetworkConfig(),
    max_documents: int = 2000,
    max_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the ``text`` of their documents.

    The network is fitted on a sample of at most ``max_documents`` whole texts and ``max_bytes``,
    half for each label. Labels that are null or name no document are ignored, and of conflicting
    ones 1 wins. Without examples of both labels, the model gives every text 0.5.
    """
    given = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    usable = given.dropna().join(documents.select("doc_id"), "doc_id", "semi")
    drawn = bottom_k_per_label(
        usable.withColumn("draw", F.xxhash64("doc_id")), max_documents // 2
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = collect_balanced_sample(materialize(labelled), max_documents, max_bytes)
    return _fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), shape)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``text_hash`` and a ``score`` from 0 to 1 that depends on ``text`` alone.

    Every row gives one row, repeated or not. A null or wordless text is one empty window.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            scores = pa.array(model.scores(chunk["text"]))
            yield chunk.drop_columns("text").append_column("score", scores)

    texts = select_keyed_texts(documents)
    return map_batches(
        texts, score, texts.drop("text").withColumn("score", F.lit(0.0)).schema
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    return exclude_documents(
        documents, score_toxicity(documents, model).where(F.col("score") >= threshold)
    )
