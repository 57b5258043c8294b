"""SetSketch: a set sketch that can be merged like HyperLogLog and compared like MinHash.

From Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each element draws
an exponentially distributed value per register. Each register stores the minimum, quantised to an
exponentially spaced grid, so the probability that two sets match in a register is at least their
Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np

from macrotide.llm.batches import GOLDEN_RATIO_64, splitmix64, lengths_to_segment_ids

# The paper's two-byte configuration: the grid's base and the exponential distribution's rate.
_BASE = 1.001
_RATE = 20.0

_HALF_WORD_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SetSketch:
    """Builds, merges and compares sketches with a fixed number of 16-bit registers."""

    registers: int

    def of_sets(self, elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of registers per segment of 64-bit ``elements``, all zero if it is empty.

        Each element generates its values in ascending order, each for a random register, so it can
        stop early once it exceeds its set's largest register minimum. Large sets need only one draw
        per element.
        """
        minima = np.full((len(sizes), self.registers), np.inf)
        set_idx = lengths_to_segment_ids(sizes)
        last_values = np.zeros(len(elements))
        n_draws = 0
        while len(elements):
            draw_ids = np.arange(
                n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64
            ) + np.uint64(1)
            random_bits = splitmix64(elements + (draw_ids * GOLDEN_RATIO_64)[:, None])
            values = last_values - np.cumsum(
                np.log(((random_bits >> _HALF_WORD_BITS) + 0.5) / 2**32), axis=0
            )
            register_idx = (
                (random_bits & _LOW_32_MASK) * np.uint64(self.registers)
            ) >> _HALF_WORD_BITS
            flat_idx = set_idx * self.registers + register_idx.astype(np.int64)
            np.minimum.at(minima.reshape(-1), flat_idx.ravel(), values.ravel())
            is_active = values[-1] < minima.max(axis=1)[set_idx]
            elements = elements[is_active]
            set_idx = set_idx[is_active]
            last_values = values[-1, is_active]
            n_draws += len(draw_ids)
        levels = 1 - np.log(minima / (_RATE * self.registers)) / np.log(_BASE)
        return np.clip(levels, 0, 2**16 - 1).astype("<u2")

    @staticmethod
    def union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two sketches into the sketch of their sets' union."""
        return np.maximum(left, right)

    def similarity(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity between one non-empty set and each of several others.

        Uses the closed-form maximum likelihood estimate from the counts of greater, smaller and
        equal registers, given the set sizes. The closed form assumes a fine grid, as used here.
        """
        n_greater = (sketch > other_sketches).sum(axis=1)
        n_smaller = (sketch < other_sketches).sum(axis=1)
        fraction = size / (size + other_sizes)
        other_fraction = other_sizes / (size + other_sizes)
        left = fraction**2 * (self.registers - n_greater)
        right = other_fraction**2 * (self.registers - n_smaller)
        root = np.sqrt(
            (left - right) ** 2
            + 4 * n_greater * n_smaller * (fraction * other_fraction) ** 2
        )
        return (left + right - root) / (2 * self.registers * fraction * other_fraction)
