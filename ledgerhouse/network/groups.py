"""Connected components of accounts linked by postings in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.operators.legs import posting_legs
from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize


def _relabel(rows: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmatched nodes unchanged."""
    joined = rows.join(
        representatives.toDF("_node", "_leader"), expr(f"{column} = _node"), "left"
    )
    return joined.selectExpr(
        *(
            f"coalesce(_leader, {name}) AS {name}" if name == column else name
            for name in rows.columns
        )
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a representative (`leader`) within two hops.

    The candidates are the node's lowest-hash neighbour and that neighbour's own lowest-hash neighbour. The one
    with the lower seeded hash is chosen.
    """
    min_neighbours = prepare_skew_join_lookup(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS near"))
    )
    two_hop_neighbours = min_neighbours.join(min_neighbours.toDF("near", "far"), "near")
    return two_hop_neighbours.selectExpr(
        "node",
        f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far) AS leader",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edges (`a`, `b`) with a `leader` that uniquely identifies its component.

    Based on randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into a nearby representative until
    no edges remain. Each iteration removes a constant fraction of the nodes, so even long paths converge in
    O(log n) iterations. No step collects all of a node's neighbours in one task.
    """
    edges = materialize(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        contracted_edges = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        ).filter("a != b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    # Resolve labels in reverse, starting from the last and smallest contraction, to keep the total work linear.
    components = contractions.pop()
    while contractions:
        components = _relabel(contractions.pop(), "leader", components)
    return components


def find_mutual_edges(postings: DataFrame) -> DataFrame:
    """Return the account pairs (`a` < `b`) that have postings in both directions."""
    endpoints = "credit_account_rk, debet_account_rk"
    return (
        postings.groupBy(
            expr(f"least({endpoints}) AS a"), expr(f"greatest({endpoints}) AS b")
        )
        .agg(expr("min(credit_account_rk) != max(credit_account_rk) AS both_ways"))
        .filter("both_ways")
        .select("a", "b")
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account that has a posting, with the lowest account key and the size of its component."""
    postings = Books.from_folder(spark, data_dir).postings
    components = connected_components(find_mutual_edges(postings))
    accounts = (
        posting_legs(postings)
        .select("account_rk")
        .distinct()
        .selectExpr("account_rk", "account_rk AS leader")
    )
    members = materialize(_relabel(accounts, "leader", components))
    groups = members.groupBy("leader").agg(
        expr("min(account_rk) AS group_rk"), expr("count(*) AS group_size")
    )
    return members.join(prepare_skew_join_lookup(groups), "leader").drop("leader")
