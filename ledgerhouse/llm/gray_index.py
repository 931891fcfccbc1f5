"""Hamming-distance self-join of 64-bit codes using a Gray-order tree index (based on Tang et al., 2015).

Codes that are close in Gray rank share many bits. The codes are sorted by that rank, and each tree node stores two
bitmasks: the bits that are set in all of its codes (`ones`) and those that are unset in all of them (`zeros`). If a
bit is in one node's `ones` and another's `zeros`, every pair of their codes differs at that bit. A node pair with
more such bits than the maximum distance is pruned, along with its descendants.

Spark traverses the upper levels with joins, down to *tiles* that hold a fixed number of codes regardless of local
density. Each task traverses the levels within a tile pair and returns a spanning forest of the matches it finds.

The index is built for three bit rotations (`turn`), each with a different third of the bits leading. In at least one
rotation, any matching pair has at most a third of the distance in the first third of the bits, and two thirds in the
first two. These tighter prefix limits therefore miss no pairs, and the number of candidates per tile grows only
logarithmically with the number of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerhouse.llm.components import merge_roots
from ledgerhouse.llm.runtime import map_batches
from ledgerhouse.operators.ordering import with_row_number
from ledgerhouse.sources.scratch import materialize

CODES_PER_TILE = 1 << 14
# Children per node above the tile level. The tree within a tile is binary.
FANOUT = 16

_ROTATION_BITS = 21
_PAIRS_PER_BATCH = 1 << 15


def _prefix_distance_limits(max_distance: int) -> list[tuple[int, int]]:
    """Return (trailing bits to ignore, maximum Hamming distance in the remaining prefix) pairs."""
    return [
        (64 - _ROTATION_BITS, max_distance // 3),
        (64 - 2 * _ROTATION_BITS, 2 * max_distance // 3),
        (0, max_distance),
    ]


def _rotate_left(code: str, bits: str) -> str:
    return f"shiftleft({code}, {bits}) | shiftrightunsigned({code}, 64 - ({bits}))"


def _build_tiles(codes: DataFrame, n_codes: int, codes_per_tile: int) -> DataFrame:
    ranked = (
        codes.selectExpr("code", "explode(array(0, 1, 2)) AS turn")
        .selectExpr(
            "turn", f"{_rotate_left('code', f'turn * {_ROTATION_BITS}')} AS code"
        )
        .selectExpr("*", "code AS rank")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return (
        with_row_number(ranked, ["turn", "rank"], "number")
        .groupBy(
            "turn",
            expr(f"(number - 1 - turn * {n_codes}L) div {codes_per_tile} AS node"),
        )
        .agg(
            expr("bit_and(code) AS ones"),
            expr("~bit_or(code) AS zeros"),
            expr("sort_array(collect_list(struct(rank, code))).code AS codes"),
        )
    )


def _find_candidate_tile_pairs(
    tiles: DataFrame, n_tiles: int, max_distance: int
) -> DataFrame:
    """Return the tile pairs `a` <= `b` of each rotation (`turn`) that remain after pruning the upper levels."""
    diff_bits = "(a_ones & b_zeros) | (a_zeros & b_ones)"
    within_limits = " AND ".join(
        f"bit_count(shiftrightunsigned({diff_bits}, {shift})) <= {limit}"
        for shift, limit in _prefix_distance_limits(max_distance)
    )
    widths = [1]
    while widths[-1] * FANOUT < n_tiles:
        widths.append(widths[-1] * FANOUT)
    pairs = tiles.filter("node = 0").selectExpr("turn", "node AS a", "node AS b")
    for width in reversed(widths):
        level = tiles.groupBy("turn", expr(f"node div {width} AS node")).agg(
            expr("bit_and(ones) AS ones"), expr("bit_and(zeros) AS zeros")
        )
        for side in "ab":
            children = level.selectExpr(
                "turn",
                f"node div {FANOUT} AS {side}",
                "node",
                f"ones AS {side}_ones",
                f"zeros AS {side}_zeros",
            )
            pairs = (
                pairs.join(children, ["turn", side])
                .drop(side)
                .withColumnRenamed("node", side)
            )
        pairs = pairs.filter(f"a <= b AND {within_limits}").select("turn", "a", "b")
    return pairs


def _build_tree_levels(codes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Build each level's `ones` and `zeros` bitmasks, root first. Padding sets both, so it never matches a code."""
    level = np.full((2, 1 << depth), ~np.uint64(0))
    level[:, : len(codes)] = codes, ~codes
    levels = [level]
    for _ in range(depth):
        levels.append(levels[-1][:, ::2] & levels[-1][:, 1::2])
    return levels[::-1]


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for codes within the distance limits. Pass a tile twice to self-join."""
    depth = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, depth)
    right_levels = _build_tree_levels(right, depth)
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (a_ones, a_zeros), (b_ones, b_zeros) = left_levels[level].take(
            a, axis=1
        ), right_levels[level].take(b, axis=1)
        diff_bits = a_ones & b_zeros | a_zeros & b_ones
        is_candidate = a <= b if left is right else np.ones(len(a), bool)
        for shift, limit in _prefix_distance_limits(max_distance):
            is_candidate &= np.bitwise_count(diff_bits >> np.uint64(shift)) <= limit
        a, b = a[is_candidate], b[is_candidate]
        if level == depth:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), _PAIRS_PER_BATCH):
            stack.append(
                (
                    level + 1,
                    a[start : start + _PAIRS_PER_BATCH],
                    b[start : start + _PAIRS_PER_BATCH],
                )
            )


def _find_spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, a_codes, b_codes in zip(
            batch["turn"], batch["a_codes"], batch["b_codes"]
        ):
            left = a_codes.values.to_numpy().view(np.uint64)
            right = (
                b_codes.values.to_numpy().view(np.uint64) if b_codes.is_valid else left
            )
            codes = (left if left is right else np.concatenate([left, right])).view(
                np.int64
            )
            roots = positions = np.arange(len(codes))
            for a, b in _find_close_pairs(left, right, max_distance):
                roots = merge_roots(roots, a, b + len(codes) - len(right))
            non_roots = np.flatnonzero(roots != positions)
            yield pa.record_batch(
                {
                    "turn": pa.repeat(rotation, len(non_roots)),
                    "a": codes[roots[non_roots]],
                    "b": codes[non_roots],
                }
            )


def find_hamming_links(
    codes: DataFrame, max_distance: int, codes_per_tile: int = CODES_PER_TILE
) -> DataFrame:
    """Return links (a, b) between distinct codes, with the same connected components as all pairs in `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    n_codes = codes.count()
    tiles = materialize(_build_tiles(codes, n_codes, codes_per_tile))
    pairs = materialize(
        _find_candidate_tile_pairs(tiles, -(-n_codes // codes_per_tile), max_distance)
    )
    for side in "ab":
        pairs = pairs.join(
            tiles.selectExpr("turn", f"node AS {side}", f"codes AS {side}_codes"),
            ["turn", side],
        )
    pair_codes = pairs.selectExpr(
        "turn", "a_codes", "if(a = b, NULL, b_codes) AS b_codes"
    )
    links = map_batches(
        pair_codes,
        partial(_find_spanning_links, max_distance=max_distance),
        "turn int, a long, b long",
    )
    endpoints = ", ".join(
        _rotate_left(side, f"64 - turn * {_ROTATION_BITS}") for side in "ab"
    )
    return links.selectExpr(
        f"least({endpoints}) AS a", f"greatest({endpoints}) AS b"
    ).distinct()
