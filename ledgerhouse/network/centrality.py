"""Account centrality in the money flow graph, measured by weighted PageRank."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerhouse.marts.lookups import convert_postings_to_roubles
from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

DAMPING = 0.85
ITERATIONS = 20
# Checkpoint scores at this interval to limit query plan growth and recomputation after an executor failure.
ITERATIONS_PER_CHECKPOINT = 5


def _find_unused_id(nodes: DataFrame) -> int:
    return next(
        candidate_id
        for candidate_id in itertools.count(-(2**62))
        if nodes.filter(col("node") == candidate_id).isEmpty()
    )


def page_rank(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from weighted edges (`sender`, `receiver`, `weight`). Scores sum to 1.

    Teleportation and the scores of dangling nodes are distributed uniformly through one virtual node, so each
    iteration is a single join and aggregation with no separate global sum. The virtual node's score is
    `teleport_mass + (total dangling score)`, so every edge into a dangling node also contributes to it.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr("stack(2, sender, weight, receiver, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(expr("CAST(sum(weight) AS double) AS sent"))
    )
    n_nodes, n_dangling = nodes.selectExpr("count(*)", "count_if(sent IS NULL)").first()
    virtual_node = f"{_find_unused_id(nodes)}L"
    uniform_share = 1 / max(n_nodes, 1)
    teleport_mass = (1 - damping) / damping

    normalized_edges = edges.join(nodes, expr("sender = node")).selectExpr(
        "sender", "receiver", "weight / sent AS share"
    )
    virtual_edges = nodes.selectExpr(
        f"{virtual_node} AS sender", "node AS receiver", f"{uniform_share}D AS share"
    )
    # A zero-weight self-loop keeps the virtual node in every iteration's result, even with no dangling nodes.
    virtual_self_loop = edges.sparkSession.sql(
        f"SELECT {virtual_node} AS sender, {virtual_node} AS receiver, 0D AS share"
    )
    transitions = materialize(
        normalized_edges.unionByName(virtual_edges)
        .unionByName(virtual_self_loop)
        .join(nodes.filter("sent IS NULL"), expr("receiver = node"), "left")
        .selectExpr(
            "sender",
            f"explode(if(node IS NULL, array(receiver), array(receiver, {virtual_node}))) AS receiver",
            "share",
        )
        # Cluster edges by receiver so that most of each iteration's aggregation happens map-side, before the shuffle.
        .hint("rebalance", "receiver")
        .sortWithinPartitions("receiver")
    )

    virtual_score = edges.sparkSession.sql(
        f"SELECT {virtual_node} AS node, {teleport_mass + n_dangling * uniform_share}D AS score"
    )
    scores = nodes.selectExpr("node", f"{uniform_share}D AS score").unionByName(
        virtual_score
    )
    join_condition = expr("sender = node")
    score_expr = expr(
        f"{damping}D * sum(share * score) + if(receiver = {virtual_node}, {teleport_mass}D, 0) AS score"
    )
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(prepare_skew_join_lookup(scores), join_condition)
            .groupBy("receiver")
            .agg(score_expr)
            .toDF("node", "score")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.filter(f"node != {virtual_node}")


def money_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account PageRank over edges from the debited to the credited account, weighted by rouble amount."""
    edges = (
        convert_postings_to_roubles(
            Books.from_folder(spark, data_dir), sides=["credit"]
        )
        .filter("credit_amount_rub > 0 AND credit_account_rk != debet_account_rk")
        .groupBy(
            expr("debet_account_rk AS sender"), expr("credit_account_rk AS receiver")
        )
        .agg(expr("sum(credit_amount_rub) AS weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "account_rk")
