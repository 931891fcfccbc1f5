"""Vectorized sequence hashing. All arithmetic wraps around at 64 bits."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `values` with a leading zero."""
    return np.concatenate(
        [np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


class RangeHasher:
    """Computes a position-independent polynomial hash of any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = prefix_sums(
            values * np.cumprod(np.full(len(values), GOLDEN_GAMMA))
        )
        self._inverse_powers = np.cumprod(
            np.full(len(values), np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64)))
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
