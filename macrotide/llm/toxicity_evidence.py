"""Feature evidence that initialises the toxicity embeddings, so a few dozen toxic texts suffice."""

import numpy as np

from macrotide.llm.batches import lengths_to_segment_ids, sorted_distinct
from macrotide.llm.toxicity_network import TextWindows

# Thresholds that a feature's log likelihood ratio and log odds ratio must exceed, respectively.
_SIGNIFICANT, _STRONG = 8.0, 1.5


def _compute_label_association(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's association strength (0 to 1) and significance-weighted score."""
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    toxic_rate = (toxic_counts + base_rate) / (toxic_counts + clean_counts + 1)
    toxic_log_ratio = np.log(toxic_rate / base_rate)
    clean_log_ratio = np.log((1 - toxic_rate) / (1 - base_rate))
    strength = np.clip((toxic_log_ratio - clean_log_ratio) / _STRONG - 1, 0, 1)
    significance = toxic_counts * toxic_log_ratio + clean_counts * clean_log_ratio
    return strength, strength * significance * (significance > _SIGNIFICANT)


def _max_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    maxima = np.zeros(num_groups)
    np.maximum.at(maxima, group_ids, values)
    return maxima


def compute_feature_evidence(windows: TextWindows, is_toxic: np.ndarray) -> np.ndarray:
    """Return how well each embedding row's feature explains the toxic labels; zero for almost all.

    The features of a clearly toxic word sum to about 1, split in proportion to their scores. A stem
    thus gets more weight than a suffix, and a harmless word that shares a few n-grams with an insult
    gets little. A word is also down-weighted if its texts contain a much higher-scoring word, as
    happens with near-duplicates of one toxic text.
    """
    spellings = windows.spellings
    n_words = len(windows.spellings.word_rows)
    text_word_pairs = sorted_distinct(
        lengths_to_segment_ids(windows.lengths) * n_words + windows.running_words
    )
    text_ids, word_ids = np.divmod(text_word_pairs, n_words)
    feature_rows = np.concatenate([spellings.word_rows, spellings.gram_rows])
    row_word_ids = np.concatenate(
        [np.arange(n_words), lengths_to_segment_ids(spellings.gram_counts)]
    )

    def sum_by_feature(
        pair_values: np.ndarray, feature_weights: np.ndarray | int = 1
    ) -> np.ndarray:
        row_values = (
            np.bincount(word_ids, pair_values, n_words)[row_word_ids] * feature_weights
        )
        return np.bincount(feature_rows, row_values, len(windows.features) + 1)

    toxic_counts = sum_by_feature(is_toxic[text_ids])
    strength, scores = _compute_label_association(
        toxic_counts, sum_by_feature(~is_toxic[text_ids])
    )
    # Only the few features with a positive score matter from here on.
    has_score = (scores > 0)[feature_rows]
    feature_rows, row_word_ids = feature_rows[has_score], row_word_ids[has_score]
    feature_weights = (
        scores[feature_rows]
        / np.bincount(row_word_ids, scores[feature_rows]).clip(min=1)[row_word_ids]
    )
    pair_scores = (
        _max_by_group(scores[feature_rows], row_word_ids, n_words)[word_ids]
        * is_toxic[text_ids]
    )
    attribution = (
        2
        * pair_scores
        / _max_by_group(pair_scores, text_ids, len(is_toxic)).clip(min=1)[text_ids]
    ).clip(max=1)
    return (
        strength
        * sum_by_feature(attribution, feature_weights)
        / toxic_counts.clip(min=1)
    )
