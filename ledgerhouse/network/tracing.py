"""Trace the possible destinations of funds from accounts missing from the master data.

A breadth-first search propagates *arrivals*: an account, the date a path of transfers reaches it, and that path's
hop count. An arrival is pruned if it is dominated, meaning that a visited one is no later and has no more hops, so
a few rows per account represent all paths. The search has no depth limit and ends when the frontier is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.network.transfers import transfers
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

# At this step interval, prune the edges that can no longer produce a new arrival.
STEPS_PER_PRUNING = 4
# A search still running after this many steps is following long paths, so it switches to path doubling.
STEPS_BEFORE_DOUBLING = 16


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, visited: DataFrame
) -> DataFrame:
    """Advance the frontier by one edge, dropping arrivals that duplicate or are dominated by a visited one."""
    arrivals = (
        edges.join(frontier, expr("sender = account_rk AND departs >= reached_on"))
        .groupBy("receiver", expr("hops + transfers AS new_hops"))
        .agg(expr("min(arrives) AS arrives"))
    )
    is_dominated = expr(
        "receiver = account_rk AND reached_on <= arrives AND hops <= new_hops"
    )
    return arrivals.join(visited, is_dominated, "left_anti").toDF(
        "account_rk", "hops", "reached_on"
    )


def _find_earliest_onward_routes(edges: DataFrame) -> DataFrame:
    """Return each sender's earliest edge to an account that has outgoing edges of its own."""
    non_terminal_edges = edges.join(
        edges.selectExpr("sender AS receiver"), "receiver", "left_semi"
    )
    earliest_edge = expr("min(struct(departs, arrives, receiver, transfers)) AS route")
    return (
        non_terminal_edges.groupBy("sender")
        .agg(earliest_edge)
        .select("sender", "route.*")
    )


def _generate_doubling_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges spanning 2, 4, 8, ... transfers by self-joining the previous level.

    Each level has at most one shortcut per sender.
    """
    join_condition = expr(
        "a.receiver = b.sender AND a.arrives <= b.departs AND a.sender != b.receiver"
    )
    shortcuts = materialize(_find_earliest_onward_routes(edges))
    path_length = 1
    n_accounts = shortcuts.count()
    # A path longer than the number of accounts must contain a cycle.
    while (path_length := 2 * path_length) <= n_accounts and not shortcuts.isEmpty():
        joined = shortcuts.alias("a").join(shortcuts.alias("b"), join_condition)
        shortcuts = materialize(
            joined.selectExpr(
                "a.sender",
                "b.receiver",
                "a.departs",
                "b.arrives",
                f"{path_length} AS transfers",
            )
        )
        yield shortcuts


def _traverse_with_shortcuts(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Find all remaining arrivals using path doubling, which traverses an unbranched path in O(log n) steps.

    The original edges are retained and every shortcut represents a real path, so shortcuts affect only performance.
    """
    visited = frontier
    edge_sets = [edges]
    shortcuts = _generate_doubling_shortcuts(edges)
    while not frontier.isEmpty():
        edge_sets.extend(islice(shortcuts, 1))
        frontier = materialize(_expand_frontier(frontier, _union(edge_sets), visited))
        visited = materialize(visited.unionByName(frontier))
    return visited


def trace_funds(transfers_df: DataFrame, known_accounts: DataFrame) -> DataFrame:
    """Return the known accounts reachable from an unknown account via transfers in non-decreasing date order.

    `reached_on` is the earliest arrival date and `min_hops` the minimum hop count. They may come from different paths.
    """
    accounts = known_accounts.select("account_rk")
    edges = materialize(
        transfers_df.select("sender", "receiver", "oper_date")
        .distinct()
        .join(accounts, expr("receiver = account_rk"), "left_semi")
        .selectExpr(
            "sender",
            "receiver",
            "oper_date AS departs",
            "oper_date AS arrives",
            "1 AS transfers",
        )
    )
    initial_frontier = (
        edges.join(accounts, expr("sender = account_rk"), "left_anti")
        .groupBy(expr("receiver AS account_rk"), expr("transfers AS hops"))
        .agg(expr("min(arrives) AS reached_on"))
    )
    frontiers = [materialize(initial_frontier)]
    while not frontiers[-1].isEmpty():
        # Only recent arrivals need checking: edges that could reproduce older ones have already been pruned.
        recent_arrivals = _union(frontiers[-STEPS_PER_PRUNING:])
        if len(frontiers) % STEPS_PER_PRUNING == 0:
            is_dominated = expr("receiver = account_rk AND arrives >= reached_on")
            edges = materialize(edges.join(recent_arrivals, is_dominated, "left_anti"))
            if len(frontiers) >= STEPS_BEFORE_DOUBLING:
                frontiers.append(_traverse_with_shortcuts(frontiers[-1], edges))
                break
        frontiers.append(
            materialize(_expand_frontier(frontiers[-1], edges, recent_arrivals))
        )
    arrivals_by_account = _union(frontiers).groupBy("account_rk")
    return arrivals_by_account.agg(
        expr("min(reached_on) AS reached_on"), expr("min(hops) AS min_hops")
    )


def trace_unknown_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account reachable from an unknown account, with its earliest arrival date and minimum hop count."""
    books = Books.from_folder(spark, data_dir)
    return trace_funds(transfers(books.postings), books.accounts)
