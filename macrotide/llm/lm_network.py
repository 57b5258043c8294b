"""A gated recurrent network that predicts the next symbol through a class-factored softmax.

Symbols are numbered by falling frequency and cut into classes of equal size. The network predicts
the class and then the member, which takes two small softmaxes instead of one over all symbols
(Mikolov et al., "Extensions of Recurrent Neural Network Language Model", 2011).
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np

from macrotide.llm.batches import lengths_to_offsets, concat_ranges
from macrotide.llm.gru import Adam, GruForwardPass, Weights, random_weights

_SYMBOL_BATCH_SIZE = 4096
_MAX_LOGIT = 60.0
_MOST_STREAMS, _FEWEST_STEPS = 256, 200
_LEARNING_RATE = 0.02
_WORKING_MEMORY_BYTES = 16 << 20


def init_weights(frequencies: np.ndarray, units: int) -> Weights:
    """Weights that predict the ``frequencies`` of a square number of symbols in any context."""
    random = np.random.default_rng(0)
    side = math.isqrt(len(frequencies))
    by_class = frequencies.reshape(side, 1, side) / frequencies.sum()
    of_class = by_class.sum(axis=2, keepdims=True)
    inputs = random_weights(random, 0.1, 3, len(frequencies), units)
    # Half of the units start with a nearly closed update gate, and so with a long memory.
    inputs[0, :, ::2] -= 1.5
    return {
        "input": inputs,
        "recurrent": random_weights(random, 0.3 * units**-0.5, 3, units, units),
        "class": random_weights(random, 0.02, units, side),
        "class_bias": np.log(of_class.ravel()).astype(np.float32),
        "member": random_weights(random, 0.02, side, units, side),
        "member_bias": np.log(by_class / of_class).astype(np.float32),
    }


def _fast_exp(values: np.ndarray) -> np.ndarray:
    """``exp`` within 3 %, by writing into the exponent bits of a float (Schraudolph, 1999).

    It is seven times faster and good enough for gradients. Scores use the exact function.
    """
    bits = values * np.float32(2**23 / math.log(2))
    bits += np.float32(2**23 * (127 - 0.043))
    return bits.astype(np.int32).view(np.float32)


class _Softmax:
    """A distribution for each row of logits, and the column that was chosen from each."""

    def __init__(self, logits: np.ndarray, chosen: np.ndarray, exp: Callable) -> None:
        self._cells = np.arange(len(chosen)) * logits.shape[1] + chosen
        self._odds = exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits))
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)

    def log_likelihoods(self) -> np.ndarray:
        return np.log(self._odds.take(self._cells)) - np.log(self._totals)

    def errors(self) -> np.ndarray:
        """The gradient of the negative log-likelihoods, in place of the distributions."""
        self._odds *= (1 / self._totals)[:, None]
        self._odds.reshape(-1)[self._cells] -= 1
        return self._odds


class Prediction:
    """What some states say about the target symbols that follow them."""

    def __init__(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        exp: Callable = np.exp,
    ) -> None:
        side = len(weights["class_bias"])
        self._weights = weights
        self._order = np.argsort(targets, kind="stable")
        self._states = states.take(self._order, axis=0)
        classes, members = np.divmod(targets[self._order], side)
        bounds = pairwise(np.searchsorted(classes, np.arange(side + 1)).tolist())
        self._rows = {
            n: slice(start, end) for n, (start, end) in enumerate(bounds) if start < end
        }
        logits = np.empty((len(targets), side), states.dtype)
        for number, rows in self._rows.items():
            product = self._states[rows] @ weights["member"][number]
            np.add(product, weights["member_bias"][number], out=logits[rows])
        self._member = _Softmax(logits, members, exp)
        logits = self._states @ weights["class"]
        self._class = _Softmax(
            np.add(logits, weights["class_bias"], out=logits), classes, exp
        )

    def log_likelihoods(self) -> np.ndarray:
        """The natural log-likelihood of each target."""
        found = np.empty(len(self._order))
        found[self._order] = (
            self._class.log_likelihoods() + self._member.log_likelihoods()
        )
        return found

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """The gradients of the summed negative log-likelihood: output weights, and states."""
        weights = self._weights
        of_classes = self._class.errors()
        of_members = self._member.errors()
        ones = np.ones(len(of_classes), of_classes.dtype)
        found = {
            name: np.zeros_like(weights[name]) for name in ("member", "member_bias")
        }
        found |= {"class": self._states.T @ of_classes, "class_bias": ones @ of_classes}
        of_states = of_classes @ weights["class"].T
        for number, rows in self._rows.items():
            found["member"][number] = self._states[rows].T @ of_members[rows]
            found["member_bias"][number] = ones[rows] @ of_members[rows]
            of_states[rows] += of_members[rows] @ weights["member"][number].T
        places = np.empty_like(self._order)
        places[self._order] = np.arange(len(places))
        return found, of_states.take(places, axis=0)


def compute_window_gradients(
    weights: Weights,
    previous: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
    end: int,
    exp: Callable = np.exp,
) -> tuple[Weights, np.ndarray]:
    """The mean loss's gradients over packed steps of ``len(state)`` streams, and the next state.

    The state is cleared after every ``end`` symbol, so that documents do not see each other.
    """
    full, rest = divmod(len(targets), len(state))
    keep = np.ones((len(targets), state.shape[1]), state.dtype)
    keep[previous == end] = 0
    inputs = weights["input"].take(previous, axis=1)
    widths = [len(state)] * full + [rest] * (rest > 0)
    run = GruForwardPass(inputs, weights["recurrent"], widths, state, keep)
    found, of_states = Prediction(weights, run.outputs, targets, exp).gradients()
    of_inputs, found["recurrent"] = run.gradients(of_states)
    units = state.shape[1]
    cells = (previous.astype(np.int64)[:, None] * units + np.arange(units)).ravel()
    # ``add.at`` is fast only if both sides have the very same dtype object; unpickled ones differ.
    found["input"] = np.zeros(weights["input"].shape, of_inputs.dtype)
    for table, gradient in zip(found["input"], of_inputs):
        np.add.at(table.reshape(-1), cells, gradient.ravel())
    return {
        name: gradient / len(targets) for name, gradient in found.items()
    }, run.state


class BpttTrainer:
    """Truncated backpropagation through time over about ``expected`` symbols, given in parts.

    Each part is cut into streams that advance together, ``window`` symbols per update. The state is
    carried from window to window, the gradient is not. The learning rate falls towards the end.
    """

    def __init__(
        self, weights: Weights, end: int, window: int, expected: float
    ) -> None:
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.seen = 0
        self._optimiser = Adam(self.weights)
        self._end = end
        self._window = window
        self._expected = expected
        self._streams = int(
            np.clip(expected / (window * _FEWEST_STEPS), 4, _MOST_STREAMS)
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Learn from every symbol of some whole documents in a row."""
        # Once a block this large has been freed, glibc keeps each window's memory for the next.
        np.empty(_WORKING_MEMORY_BYTES, np.uint8)
        streams = min(self._streams, len(symbols))
        lengths = (len(symbols) + np.arange(streams)[::-1]) // streams
        starts = lengths_to_offsets(lengths)[:-1]
        before = np.roll(symbols, 1)
        state = np.zeros((streams, self.weights["recurrent"].shape[-1]), np.float32)
        for first in range(0, lengths[0], self._window):
            steps = np.arange(first, first + self._window)[:, None]
            places = (starts + steps)[steps < lengths]
            gradients, state = compute_window_gradients(
                self.weights,
                before[places],
                symbols[places],
                state,
                self._end,
                _fast_exp,
            )
            remaining = max(0.05, 1 - self.seen / self._expected)
            self._optimiser.step(
                gradients, _LEARNING_RATE * (streams / _MOST_STREAMS) ** 0.5 * remaining
            )
            self.seen += len(places)


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The natural log-likelihood of each of some whole documents that lie in a row.

    All end with the same symbol, which thereby also precedes each. They advance together a window
    at a time, and each keeps its state from its first symbol to its last.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    falling = lengths[order]
    state = np.zeros(
        (len(lengths), weights["recurrent"].shape[-1]), weights["recurrent"].dtype
    )
    totals, done = np.zeros(len(lengths)), 0
    while done < falling[0]:
        steps = np.arange(
            done, min(falling[0], done + 1 + _SYMBOL_BATCH_SIZE // len(state))
        )
        widths = np.searchsorted(-falling, -steps)
        document = concat_ranges(0, widths)
        places = starts[document] + np.repeat(steps, widths)
        inputs = weights["input"].take(symbols[places - 1], axis=1)
        run = GruForwardPass(inputs, weights["recurrent"], widths.tolist(), state)
        likelihoods = Prediction(
            weights, run.outputs, symbols[places]
        ).log_likelihoods()
        totals[order[: widths[0]]] += np.bincount(document, likelihoods)
        state, done = run.state, done + len(steps)
    return totals
