"""Approximate k-nearest-neighbour graph by cosine similarity, built with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Each round therefore builds a candidate *pool* from every node's
forward and reverse neighbours, and proposes the most similar pool members to each other. The initial pools are
random-hyperplane LSH buckets. A *link* is a pair at or above the similarity threshold. A neighbour list that is full
of links is saturated, and its capacity doubles.

Once the link counts converge, recall is audited against a brute-force search on a sample. If it is below target, pools
from new hyperplanes are added and the descent continues. Convergence and recall are measured separately for three
*density classes*: sparse nodes, whose links do not fill the initial capacity; crowded nodes, which saturate the maximum
capacity; and those between. This stops the many easy links among near duplicates from ending the search for isolated pairs.

A pool that is too large for one task is split into blocks, which are compared pairwise. Only comparisons between blocks
of its *core*, the members within half the threshold angle of its centroid, can be skipped: those are always linked.

The audit sample grows until it contains enough sparse nodes with a link, or all nodes. More nodes need more hyperplanes,
which separate more similar pairs, so the minimum number of attempts also grows with the node count.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, size, when, xxhash64

from ledgerhouse.llm.components import merge_roots
from ledgerhouse.llm.runtime import map_batches, store
from ledgerhouse.operators.skew import prepare_skew_join_lookup

logger = logging.getLogger(__name__)

# Sentinel below any cosine, used as the minimum similarity for a neighbour list that is not full.
_NO_MIN_COSINE = -2.0
# Safety margin, well above the floating-point error of a cosine.
_CORE_MARGIN = 1e-9
_ROWS_PER_BATCH = 2048
_QUERIES_PER_BATCH = 16_384
# While recall is below target, allow up to this multiple of the minimum number of attempts.
_PATIENCE = 5


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building the nearest-neighbour graph.

    threshold: minimum cosine similarity for two vectors to be linked.
    neighbours, max_neighbours: initial and maximum capacity of a neighbour list.
    partitions: hyperplane sets per attempt. Each splits the nodes into pools of about half `max_pool`.
    max_pool: block size. A task compares two blocks at a time, regardless of the pool size.
    max_rounds, min_gain: an attempt ends after `max_rounds`, or when no density class gains this fraction of its links.
    meeting_chance: required probability that a pair at the threshold has shared a bucket before stopping early.
    audit_queries, audit_sparse: approximate initial audit sample size, and the number of sparse nodes it requires.
    target_recall: audited recall that each density class must reach.
    min_recall: audited recall below which the graph is unusable.
    max_attempts: fixed limit on attempts. If unset, the limit grows with the number of nodes.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 32
    partitions: int = 12
    max_pool: int = 512
    max_rounds: int = 8
    min_gain: float = 0.002
    meeting_chance: float = 0.9
    audit_queries: int = 1024
    audit_sparse: int = 256
    target_recall: float = 0.98
    min_recall: float = 0.9
    max_attempts: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.meeting_chance < 1):
            raise ValueError(
                "the threshold and the meeting chance must lie between 0 and 1"
            )

    def least_attempts(self, planes: int) -> int:
        """Return the attempts needed for `meeting_chance`. A random plane separates a pair with probability angle / pi."""
        collision_probability = (1 - math.acos(self.threshold) / math.pi) ** planes
        return math.ceil(
            -math.log1p(-self.meeting_chance)
            / (collision_probability * self.partitions)
        )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(
            *(np.sqrt(np.einsum("ij,ij->i", side, side)) for side in (left, right))
        )
    )


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (nodes, vectors) in bounded batches, each with a single vector dimension."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions):
            dimension_batch = batch.filter(dimensions == dimension)
            for start in range(0, len(dimension_batch), _ROWS_PER_BATCH):
                rows = dimension_batch[start : start + _ROWS_PER_BATCH]
                yield rows["node"].to_numpy(), to_matrix(rows["vector"])


def iter_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of each group of consecutive rows with the same `pool` and `vector` dimension."""

    def split_pools(
        rows: pa.RecordBatch, bounds: list[int]
    ) -> Iterator[dict[str, np.ndarray]]:
        columns = {
            name: rows[name].to_numpy()
            for name in rows.schema.names
            if name != "vector"
        }
        values = rows["vector"].values.to_numpy()
        offsets = rows["vector"].offsets.to_numpy()
        for start, end in pairwise(bounds):
            vectors = (
                values[offsets[start] : offsets[end]]
                .astype(np.float64)
                .reshape(end - start, -1)
            )
            yield {name: column[start:end] for name, column in columns.items()} | {
                "vector": vectors
            }

    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        changes = np.diff(rows["pool"].to_numpy()) | np.diff(
            rows["vector"].offsets.to_numpy(), 2
        )
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist()]
        yield from split_pools(rows, bounds)
        pending = [rows[bounds[-1] :]]
    for rows in pending:
        yield from split_pools(rows, [0, len(rows)])


def partition_by_pool(members: DataFrame) -> DataFrame:
    """Repartition by pool and sort within partitions, as required by `iter_pools`."""
    return members.repartition("pool").sortWithinPartitions(
        "pool", size("vector"), "node"
    )


def dot_product(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)"


def flag_core_members(
    members: DataFrame, group_cols: list[str], threshold: float
) -> DataFrame:
    """Add `in_core` to rows with a `vector` and its `norm`. Any two members of a group's core are linked."""
    centroids = (
        members.selectExpr(*group_cols, "norm", "posexplode(vector) AS (axis, value)")
        .groupBy(*group_cols, "axis")
        .agg(expr("sum(value / norm) AS total"))
        .groupBy(*group_cols)
        .agg(expr("sort_array(collect_list(struct(axis, total))).total AS centre"))
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN
    in_core = f"{dot_product('vector', 'centre')} > {min_cosine}D * norm * sqrt({dot_product('centre', 'centre')})"
    return (
        members.join(prepare_skew_join_lookup(centroids), group_cols)
        .withColumn("in_core", expr(in_core))
        .drop("centre")
    )


def _build_block_pairs(
    members: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Split large pools (around, node, vector) into two-block pools (pool, node) and core spanning links (a, b).

    Any two members of a large pool either share one of the resulting pools or are both in its core.
    """
    group_cols = ["around", "length"]
    members = store(
        members.selectExpr(
            "*",
            "size(vector) AS length",
            f"sqrt({dot_product('vector', 'vector')}) AS norm",
        )
    )
    members = store(
        flag_core_members(members, group_cols, config.threshold).select(
            *group_cols, "node", "in_core"
        )
    )
    # Split a core only into blocks large enough to saturate a neighbour list on their own.
    core_block_size = max(config.max_pool, 2 * config.max_neighbours)
    block_counts = members.groupBy(*group_cols).agg(
        expr(f"ceil(count_if(NOT in_core) / {config.max_pool}) AS rim_blocks"),
        expr(f"ceil(count_if(in_core) / {core_block_size}) AS core_blocks"),
        expr("min(if(in_core, node, NULL)) AS core_root"),
    )
    members = members.join(prepare_skew_join_lookup(block_counts), group_cols)
    hash_expr = "xxhash64(around, node)"
    block_expr = f"if(in_core, rim_blocks + pmod({hash_expr}, core_blocks), pmod({hash_expr}, rim_blocks))"
    other_blocks = "array_remove(sequence(0L, rim_blocks + if(in_core, 0, core_blocks) - 1), block)"
    paired_blocks = f"if(rim_blocks = 0 OR rim_blocks + core_blocks = 1, array(block), {other_blocks})"
    pools = (
        members.withColumn("block", expr(block_expr))
        .selectExpr("around", "node", "block", f"explode({paired_blocks}) AS against")
        .selectExpr(
            "xxhash64(around, least(block, against), greatest(block, against)) AS pool",
            "node",
        )
    )
    return pools, members.where("in_core AND node != core_root").selectExpr(
        "core_root AS a", "node AS b"
    )


def _assign_hyperplane_buckets(
    batches: Iterator[pa.RecordBatch],
    partitions: int,
    planes: int,
    seed: tuple[int, ...],
):
    for nodes, vectors in _batch_by_dimension(batches):
        normals = np.random.default_rng([*seed, vectors.shape[1]]).normal(
            size=(partitions, vectors.shape[1], planes)
        )
        buckets = (vectors @ normals > 0) @ (
            1 << np.arange(planes)
        ) * partitions + np.arange(partitions)[:, None]
        yield pa.record_batch(
            {"around": buckets.ravel(), "node": np.tile(nodes, partitions)}
        )


def _find_pool_candidates(
    pool: dict[str, np.ndarray], threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each member's top-k candidates above its `floor`, then spanning links (NaN cosine) for each component."""
    nodes = pool["node"]
    similarities = cosine_similarities(pool["vector"], pool["vector"])
    np.fill_diagonal(similarities, _NO_MIN_COSINE)
    positions = np.arange(len(nodes))
    top_k = np.argsort(-similarities, axis=1)[:, : pool["capacity"].max()]
    within_capacity = np.arange(top_k.shape[1]) < pool["capacity"][:, None]
    rows, ranks = np.nonzero(
        within_capacity
        & (similarities[positions[:, None], top_k] > pool["floor"][:, None])
    )
    yield nodes[rows], nodes[top_k[rows, ranks]], similarities[rows, top_k[rows, ranks]]
    if (is_linked := similarities >= threshold).any():
        roots = merge_roots(positions, *np.nonzero(is_linked))
        non_roots = np.flatnonzero(roots != positions)
        yield nodes[roots[non_roots]], nodes[non_roots], np.full(len(non_roots), np.nan)


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(
        (
            pairs
            for pool in iter_pools(batches)
            for pairs in _find_pool_candidates(pool, threshold)
        ),
        128,
    ):
        node, other, cosine = map(np.concatenate, zip(*chunk))
        yield pa.record_batch(
            {"node": node, "other": other, "cosine": pa.array(cosine, from_pandas=True)}
        )


def _count_exact_links(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, threshold: float
):
    query_batches = list(_batch_by_dimension(queries.to_batches()))
    counts = Counter()
    for nodes, vectors in _batch_by_dimension(batches):
        for query_nodes, query_vectors in query_batches:
            if query_vectors.shape[1] == vectors.shape[1]:
                is_linked = (
                    cosine_similarities(query_vectors, vectors) >= threshold
                ) & (query_nodes[:, None] != nodes)
                counts.update(
                    dict(zip(query_nodes.tolist(), is_linked.sum(axis=1).tolist()))
                )
    if counts := +counts:
        yield pa.record_batch(
            {"node": list(counts), "true_links": list(counts.values())}
        )


class NeighbourGraph:
    """Nearest-neighbour graph over `nodes` (node, vector). Vectors must be distinct, finite and non-zero.

    lists: one row per `node` with its `neighbours` (cosine, other, fresh) by descending cosine, `capacity` and `n_links`.
    recall: the lowest audited recall of any density class, with true link counts capped at the maximum list
        capacity. None if no link was audited.
    """

    def __init__(self, nodes: DataFrame, config: NNDescentConfig) -> None:
        self._nodes = nodes.select("node", "vector")
        self._descent = config
        self._ties: list[DataFrame] = []
        self.lists = nodes.selectExpr(
            "node",
            "CAST(array() AS array<struct<cosine: double, other: long, fresh: boolean>>) AS neighbours",
            f"{config.neighbours} AS capacity",
        )
        n_nodes = nodes.count()
        ground_truth = self._audited_links(n_nodes)
        planes = math.ceil(math.log2(max(2, 2 * n_nodes / config.max_pool)))
        assign_buckets = partial(
            _assign_hyperplane_buckets, partitions=config.partitions, planes=planes
        )
        min_attempts = config.least_attempts(planes)
        max_attempts = config.max_attempts or _PATIENCE * min_attempts
        for attempt in range(max_attempts):
            buckets = map_batches(
                self._nodes,
                partial(assign_buckets, seed=(config.seed, attempt)),
                "around long, node long",
            )
            self._improve(store(buckets).withColumn("fresh", lit(True)))
            self._descend()
            self.recall = self._recall(ground_truth)
            if attempt + 1 >= min_attempts and (
                self.recall is None or self.recall >= config.target_recall
            ):
                return
        logger.warning(
            "audited recall is %.5s after %d attempts, of at least %d needed",
            self.recall,
            max_attempts,
            min_attempts,
        )

    def listed_links(self) -> DataFrame:
        """Return the links (node, other) in either endpoint's neighbour list, once in each direction."""
        links = self.lists.selectExpr("node", "inline(neighbours)").where(
            col("cosine") >= self._descent.threshold
        )
        return links.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        ).distinct()

    def spanning_links(self) -> DataFrame:
        """Return links (a, b) that connect every linked pair that shared a pool, even if it fit in no neighbour list."""
        return reduce(DataFrame.union, self._ties).distinct()

    def _kind(self, count_col: str) -> Column:
        is_crowded = col(count_col) >= self._descent.max_neighbours
        is_sparse = col(count_col) < self._descent.neighbours
        return (
            when(is_crowded, "crowded").when(is_sparse, "sparse").otherwise("between")
        )

    def _descend(self) -> None:
        def collect_stats() -> tuple[int, Counter]:
            totals = (
                self.lists.groupBy(self._kind("n_links"))
                .sum("capacity", "n_links")
                .collect()
            )
            return sum(capacity for _, capacity, _ in totals), Counter(
                {density: n_links for density, _, n_links in totals}
            )

        capacity, n_links = collect_stats()
        for _ in range(self._descent.max_rounds):
            edges = self.lists.selectExpr("node AS own", "inline(neighbours)")
            members = edges.selectExpr(
                "stack(3, own, own, own, other, other, own) AS (around, node)", "fresh"
            )
            self._improve(
                members.groupBy("around", "node").agg(F.max("fresh").alias("fresh"))
            )
            (prev_capacity, prev_n_links), (capacity, n_links) = (
                capacity,
                n_links,
            ), collect_stats()
            # A density class's total can also decrease, when its nodes gain enough links to move to another class.
            deltas = {
                density: abs(n_links[density] - prev_n_links[density])
                for density in n_links | prev_n_links
            }
            if capacity == prev_capacity and all(
                deltas[density] <= self._descent.min_gain * n_links[density]
                for density in deltas
            ):
                return

    def _improve(self, members: DataFrame) -> None:
        """Compare the nodes within each `around` group that has a `fresh` member, and update the neighbour lists."""
        config = self._descent
        pool_sizes = members.groupBy("around").agg(
            expr("count(*) AS size"), expr("max(fresh) AS changed")
        )
        active_members = members.join(
            prepare_skew_join_lookup(pool_sizes.where("changed")), "around"
        )
        members = store(
            active_members.selectExpr(
                "around", "node", f"size > {2 * config.max_pool} AS large"
            )
        )
        pools = members.where("NOT large").selectExpr(
            "xxhash64(around) AS pool", "node"
        )
        oversized = members.where("large")
        if not oversized.isEmpty():
            block_pairs, core_links = _build_block_pairs(
                oversized.join(prepare_skew_join_lookup(self._nodes), "node"), config
            )
            # Repartition before joining the vectors, since a few members can explode into many rows.
            pools = pools.union(block_pairs.repartition("pool"))
            self._ties.append(core_links)
        min_cosines = self.lists.selectExpr(
            "node",
            "capacity",
            f"coalesce(get(neighbours, capacity - 1).cosine, {_NO_MIN_COSINE}D) AS floor",
        )
        pools = pools.join(
            prepare_skew_join_lookup(self._nodes.join(min_cosines, "node")), "node"
        )
        compare = partial(_generate_candidates, threshold=config.threshold)
        candidates = store(
            map_batches(
                partition_by_pool(pools),
                compare,
                "node long, other long, cosine double",
            )
        )
        self._ties.append(
            candidates.where("cosine IS NULL").selectExpr("node AS a", "other AS b")
        )
        self.lists = store(self._merged(candidates.where("cosine IS NOT NULL")))

    def _merged(self, candidates: DataFrame) -> DataFrame:
        config = self._descent
        existing = self.lists.selectExpr(
            "node", "capacity", "inline_outer(neighbours)"
        ).withColumn("fresh", lit(False))
        entry_expr = "if(other IS NULL, NULL, struct(cosine, other, fresh))"
        return (
            existing.unionByName(
                candidates.withColumn("fresh", lit(True)), allowMissingColumns=True
            )
            .groupBy("node", "other")
            .agg(
                F.max("cosine").alias("cosine"),
                F.min("fresh").alias("fresh"),
                F.max("capacity").alias("capacity"),
            )
            # Spark applies the per-node top-k limit in each task before the shuffle, so hot nodes do not cause skew.
            .withColumn(
                "rank",
                expr(
                    "row_number() OVER (PARTITION BY node ORDER BY fresh, cosine DESC, other)"
                ),
            )
            .where(f"rank <= {2 * config.max_neighbours}")
            .groupBy("node")
            .agg(
                F.max("capacity").alias("was"),
                expr(f"sort_array(collect_list({entry_expr}), false) AS best"),
            )
            .selectExpr("node", "was", "slice(best, 1, was) AS best")
            .selectExpr(
                "*",
                f"size(filter(best, entry -> entry.cosine >= {config.threshold}D)) AS n_links",
            )
            .selectExpr(
                "*",
                f"if(n_links = was, least(2 * was, {config.max_neighbours}), was) AS capacity",
            )
            .selectExpr(
                "node",
                "transform(best, e -> struct(e.cosine, e.other, e.fresh OR capacity > was AS fresh)) AS neighbours",
                "capacity",
                "n_links",
            )
        )

    def _audited_links(self, n_nodes: int) -> DataFrame:
        """Count each sampled node's `true_links` by brute force against all nodes, omitting nodes with no links."""
        config = self._descent
        ground_truth = self._nodes.selectExpr("node", "0L AS true_links").limit(0)
        sample_key = pmod(xxhash64(lit(config.seed), "vector"), lit(n_nodes))
        start, end, n_sparse = 0, config.audit_queries, 0
        while start < min(end, n_nodes) and n_sparse < config.audit_sparse:
            sample = self._nodes.where(sample_key.between(start, end - 1))
            count_links = partial(
                _count_exact_links,
                queries=store(sample).toArrow(),
                threshold=config.threshold,
            )
            partial_counts = map_batches(
                self._nodes, count_links, "node long, true_links long"
            )
            link_counts = store(
                partial_counts.groupBy("node").agg(
                    F.sum("true_links").alias("true_links")
                )
            )
            ground_truth = ground_truth.union(link_counts)
            n_sparse += link_counts.where(self._kind("true_links") == "sparse").count()
            start = end
            end = end + min(3 * end, _QUERIES_PER_BATCH)
        return ground_truth

    def _recall(self, ground_truth: DataFrame) -> float | None:
        recall_expr = f"sum(least(n_links, true_links)) / sum(least(true_links, {self._descent.max_neighbours})) AS share"
        recall_by_density = (
            self.lists.join(ground_truth, "node")
            .groupBy(self._kind("true_links"))
            .agg(expr(recall_expr))
        )
        return min((row.share for row in recall_by_density.collect()), default=None)
