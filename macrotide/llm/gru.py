"""NumPy implementations of a GRU layer with backpropagation and the Adam optimizer.

Sequences are batched in time-major packed order: step 0 of all sequences, then step 1 of those that
have one, and so on, longest sequence first. The gates use the piecewise linear hard sigmoid, which
costs a tenth as much as the logistic sigmoid.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np

Weights = dict[str, np.ndarray]

_GATE_SLOPE = 0.25


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Sample float32 weights from a zero-mean normal distribution."""
    return rng.normal(0, scale, shape).astype(np.float32)


class GruForwardPass:
    """A GRU forward pass over packed sequences. ``outputs`` holds the hidden state after each step.

    ``inputs`` (3 x steps x units) are the input projections for the update gate, reset gate and
    candidate state, and ``recurrent`` (3 x units x units) holds the matching recurrent weights.
    ``batch_sizes`` is the number of active sequences at each time step. Where ``keep_mask``
    (steps x units) is zero, the hidden state is cleared before the step.
    """

    def __init__(
        self,
        inputs: np.ndarray,
        recurrent: np.ndarray,
        batch_sizes: Sequence[int],
        state: np.ndarray,
        keep_mask: np.ndarray | None = None,
    ) -> None:
        self.outputs = np.empty(inputs.shape[1:], inputs.dtype)
        self._recurrent = recurrent
        self._keep = keep_mask
        self._trace = []
        for start, end in pairwise(accumulate(batch_sizes, initial=0)):
            step = slice(start, end)
            state = state[: end - start]
            if keep_mask is not None:
                state = state * keep_mask[step]
            projected = state @ recurrent
            gates = ((inputs[:2, step] + projected[:2]) * _GATE_SLOPE + 0.5).clip(0, 1)
            candidate = np.tanh(inputs[2, step] + gates[1] * projected[2])
            self._trace.append((step, state, gates, projected[2], candidate))
            state = np.add(
                state, gates[0] * (candidate - state), out=self.outputs[step]
            )
        self.state = state

    def gradients(self, grad_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients of ``inputs`` and ``recurrent``.

        No gradient is propagated to the initial state.
        """
        grad_inputs = np.empty((3, *grad_outputs.shape), grad_outputs.dtype)
        grad_recurrent = np.zeros_like(self._recurrent)
        recurrent_t = self._recurrent.transpose(0, 2, 1).copy()
        grad_carry = grad_outputs[:0]
        for step, state, gates, candidate_proj, candidate in reversed(self._trace):
            grad_state = grad_outputs[step].copy()
            grad_state[: len(grad_carry)] += grad_carry
            grad_candidate = grad_state * gates[0]
            grad_preactivation = grad_candidate * (1 - candidate * candidate)
            grad_projected = np.empty((3, *grad_state.shape), grad_state.dtype)
            np.multiply(grad_state, candidate - state, out=grad_projected[0])
            np.multiply(grad_preactivation, candidate_proj, out=grad_projected[1])
            np.multiply(grad_preactivation, gates[1], out=grad_projected[2])
            grad_projected[:2] *= np.ceil(gates - gates * gates) * _GATE_SLOPE
            grad_inputs[:2, step], grad_inputs[2, step] = (
                grad_projected[:2],
                grad_preactivation,
            )
            grad_recurrent += state.T @ grad_projected
            update_term, reset_term, candidate_term = grad_projected @ recurrent_t
            grad_carry = (
                grad_state - grad_candidate + update_term + reset_term + candidate_term
            )
            if self._keep is not None:
                grad_carry *= self._keep[step]
        return grad_inputs, grad_recurrent


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Weights are updated in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments: dict[str, np.ndarray] = {}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update to each weight that has a gradient."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            if name not in self._moments:
                self._moments[name] = np.zeros((2, *gradient.shape), gradient.dtype)
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
