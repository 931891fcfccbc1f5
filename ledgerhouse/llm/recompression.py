"""Recompression (Jez, 2015): repeatedly replace runs and pairs of symbols with single new symbols.

A symbol's ID (its name) is a hash of its round and its parts, and a hash of that ID determines whether it is the left
or right half of a pair. All tasks therefore assign the same IDs without a shared dictionary. Each symbol also tracks
its context: the range of words that its creation depends on. If the context lies within a passage, the symbol is
*interior* to it, and is created in every copy of the passage regardless of the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from ledgerhouse.llm.hashing import GOLDEN_GAMMA, mix64

# Compress runs once every N rounds. Run boundaries depend on both neighbours, so these rounds shrink the interior.
RUN_COMPRESSION_INTERVAL = 6
# Length in words at which unrelated passages are unlikely to share a symbol.
DISTINCTIVE_SYMBOL_WORDS = 6


class Symbols(NamedTuple):
    """A symbol sequence as parallel arrays: IDs (`names`), sizes in words, and context ranges from `low` to `high`."""

    names: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, positions: np.ndarray) -> Symbols:
        return Symbols(*(column.take(positions) for column in self))

    def neighbours_need(self) -> tuple[np.ndarray, np.ndarray]:
        """Return `low` of each predecessor and `high` of each successor. Sentinels mark unknown context past the ends."""
        sentinel = np.array([1 << 29], np.int32)
        return np.concatenate([-sentinel, self.low[:-1]]), np.concatenate(
            [self.high[1:], sentinel]
        )


def _compress_runs(symbols: Symbols, salt: np.uint64) -> tuple[Symbols, np.ndarray]:
    """Collapse runs of equal symbols. Return the compressed sequence and a mask of its new symbols."""
    names = symbols.names
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    lengths = np.diff(starts, append=len(names))
    low, high = symbols.neighbours_need()
    run_names = np.where(
        lengths > 1,
        mix64((names[starts] + salt) * GOLDEN_GAMMA + lengths.astype(np.uint64)),
        names[starts],
    )
    sizes = symbols.sizes[starts] * lengths.astype(np.int32)
    return (
        Symbols(run_names, sizes, low[starts], high[starts + lengths - 1]),
        lengths > 1,
    )


def _compress_pairs(symbols: Symbols, salt: np.uint64) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. Return the compressed sequence and a mask of its new symbols."""
    salted = mix64(symbols.names + salt)
    is_left = salted.view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    pair_starts = np.flatnonzero(is_pair_start)
    names = symbols.names.copy()
    sizes = symbols.sizes.copy()
    names[pair_starts] = mix64(salted[pair_starts] + names[pair_starts + 1])
    sizes[pair_starts] += sizes[pair_starts + 1]
    low, high = symbols.neighbours_need()
    merged = Symbols(
        names,
        sizes,
        np.where(is_left, symbols.low, low),
        np.where(is_left, high, symbols.high),
    )
    output_indices = np.flatnonzero(~np.append(False, is_pair_start[:-1]))
    return merged.at(output_indices), is_pair_start[output_indices]


def _interior_symbols(words: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each round's new symbols that are interior to at least one window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones(len(words), np.int32), positions, positions + 1)
    for round_number in count():
        compress = (
            _compress_pairs
            if round_number % RUN_COMPRESSION_INTERVAL
            else _compress_runs
        )
        symbols, is_new = compress(symbols, np.uint64(round_number))
        fits_window = symbols.high - symbols.low <= window
        if not fits_window.any():
            return
        yield symbols.at(np.flatnonzero(is_new & fits_window))


def select_window_anchors(
    words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence index and ID of the highest-scoring interior symbol for the window at each position.

    Longer symbols rank higher, up to `DISTINCTIVE_SYMBOL_WORDS`, then those with the smallest context, since they cover
    the most windows. Ties go to the later round, then the rightmost symbol. The fallback is the window's first word.
    The selection depends only on the window's words, so identical windows always have identical anchors.
    """
    # Sparse table: row k holds the best score for the 2**k windows starting at each position.
    best_scores = np.zeros((window.bit_length(), len(words)), np.int64)
    best_scores[0] = np.arange(len(words))
    names, n_symbols = [words], len(words)
    for symbols in _interior_symbols(words, window):
        scores = np.minimum(symbols.sizes, DISTINCTIVE_SYMBOL_WORDS) * window - (
            symbols.high - symbols.low
        )
        packed_scores = scores.astype(np.int64) << 32 | np.arange(
            n_symbols, n_symbols + len(symbols.names)
        )
        start = np.maximum(symbols.high - window, 0)
        stop = symbols.low + 1
        level = np.frexp(stop - start)[1].astype(np.int64) - 1
        for position in (start, stop - (1 << level)):
            np.maximum.at(
                best_scores.ravel(), level * len(words) + position, packed_scores
            )
        names.append(symbols.names)
        n_symbols += len(packed_scores)
    for level in range(len(best_scores) - 1, 0, -1):
        half_width = 1 << level - 1
        np.maximum(
            best_scores[level - 1], best_scores[level], out=best_scores[level - 1]
        )
        np.maximum(
            best_scores[level - 1, half_width:],
            best_scores[level, :-half_width],
            out=best_scores[level - 1, half_width:],
        )
    occurrences = best_scores[0] & 0xFFFFFFFF
    return occurrences, np.concatenate(names)[occurrences]
