"""Tests for the recurrent networks' gradients and likelihoods against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from macrotide.llm import lm_network, toxicity_network
from macrotide.llm.batches import hash_char_ngrams, iter_chunks, hash_strings
from macrotide.llm.toxicity_network import ForwardPass, NetworkConfig, TextWindows

END_TOKEN = 3


def perturb_weights(weights, seed=0):
    rng = np.random.default_rng(seed)
    return {
        name: value + rng.normal(0, 0.6, value.shape) for name, value in weights.items()
    }


def assert_gradients(loss_fn, params, gradients):
    rng = np.random.default_rng(1)
    for name, gradient in gradients.items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss_fn(params | {name: params[name] + delta}) for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def reference_log_likelihood(weights, document):
    """Compute a document's log-likelihood one symbol at a time."""
    state, total = np.zeros(5), 0.0
    for previous, symbol in zip([END_TOKEN, *document], document):
        input_proj = weights["input"][:, previous]
        hidden_proj = state @ weights["recurrent"]
        update, reset = np.clip((input_proj[:2] + hidden_proj[:2]) / 4 + 0.5, 0, 1)
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, 4)
        class_scores = np.exp(state @ weights["class"] + weights["class_bias"])
        member_scores = np.exp(
            state @ weights["member"][class_id] + weights["member_bias"][class_id, 0]
        )
        total += np.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
    return total


def test_hidden_state_carries_across_windows():
    weights = perturb_weights(lm_network.init_weights(np.ones(16), 5))
    rng = np.random.default_rng(2)
    documents = [
        [*rng.integers(4, 16, size), END_TOKEN] for size in (3, 9000, 0, 2500, 3)
    ]
    lengths = np.array([len(document) for document in documents])
    actual = lm_network.log_likelihoods(weights, np.concatenate(documents), lengths)
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, document) for document in documents]
    )


def test_language_model_gradients():
    weights = perturb_weights(lm_network.init_weights(np.ones(16), 5))
    documents = [[5, 9, END_TOKEN], [0, 15, END_TOKEN], [7, 7, 2, 12, END_TOKEN]]
    # Two streams packed in time-major order: the first two documents concatenated, and the third.
    targets = np.array([5, 7, 9, 7, END_TOKEN, 2, 0, 12, 15, END_TOKEN, END_TOKEN])
    inputs = np.array([END_TOKEN, END_TOKEN, *targets[:-2]])
    gradients, _ = lm_network.compute_window_gradients(
        weights, inputs, targets, np.zeros((2, 5)), END_TOKEN
    )

    def loss(params):
        return -sum(
            reference_log_likelihood(params, document) for document in documents
        ) / len(targets)

    assert gradients.keys() == weights.keys()
    assert_gradients(loss, weights, gradients)


def test_toxicity_network_gradients():
    rng = np.random.default_rng(3)
    weights = toxicity_network.initial_weights(
        NetworkConfig(embedding=2, units=3), 0, rng
    )
    params = perturb_weights(weights | {"vectors": np.zeros((6, 4))})
    word_ids = rng.integers(6, size=(7, 4))
    logit_gradients = rng.normal(size=4)
    gradients, vector_gradients = ForwardPass(
        params, params["vectors"], word_ids
    ).gradients(logit_gradients)

    def loss(perturbed_params):
        return (
            ForwardPass(perturbed_params, perturbed_params["vectors"], word_ids).logits
            @ logit_gradients
        )

    assert_gradients(loss, params, gradients | {"vectors": vector_gradients})


def test_windows_overlap_and_cover_every_word():
    windows = TextWindows(
        pa.array(["a B,c d e f g h!", None, "a"]), NetworkConfig(window=4, stride=3)
    )
    expected = [[0, 1, 2, 3], [3, 4, 5, 6], [4, 5, 6, 7], [8, 8, 8, 8], [0, 8, 8, 8]]
    assert windows.words.T.tolist() == expected and windows.counts.tolist() == [3, 1, 1]


def test_string_hashes_depend_only_on_value():
    values = [
        "",
        "a",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "abcdefgh" * 2,
        "12345678abcdefgh",
    ]
    hashes = hash_strings(pa.array(values)).tolist()
    assert len(set(hashes)) == len(values)
    assert hash_strings(pa.array(["x", *reversed(values)])[1:]).tolist() == hashes[::-1]


def test_char_ngrams_do_not_cross_string_boundaries():
    row_indices, ngram_hashes = hash_char_ngrams(
        pa.array(["abab", "", "ab"]), (2, 4), 24
    )
    assert np.bincount(row_indices).tolist() == [5 + 3, 1, 3 + 1]
    # " a", "ab" and "b " occur in both non-empty strings.
    assert (
        len(set(ngram_hashes[row_indices == 0]) & set(ngram_hashes[row_indices == 2]))
        == 3
    )


def test_iter_chunks_coalesces_small_batches_without_splitting_values():
    texts = ["aa", None, "bb", "c" * 20, "", "dd", "ee"]
    batches = pa.table({"text": texts}).to_batches(2)
    actual = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks(batches, "text", 8, row_bytes=1)
    ]
    assert actual == [texts[:4], texts[4:6], texts[6:]]
