"""Detect same-day round trips, where the same amount cycles through three accounts and inflates their turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.network.transfers import transfers
from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

_DAY_AND_AMOUNT = ["oper_date", "amount"]


def _find_candidate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct transfers that could be in a cycle, using a cheap prefilter with no false negatives.

    A cycle needs three transfers with the same date and amount, between accounts that both send and receive that
    amount. Transfers are grouped by a hash of date and amount, with senders and receivers tracked in 64-bit masks.
    """
    hashed_edges = edges.selectExpr(
        "*",
        "xxhash64(oper_date, amount) AS tag",
        *(
            f"shiftleft(1L, pmod(hash({endpoint}), 64)) AS {endpoint}_bit"
            for endpoint in ("sender", "receiver")
        ),
    )
    candidate_groups = materialize(
        hashed_edges.groupBy("tag")
        .agg(
            expr(
                "if(count(*) >= 3, bit_or(sender_bit) & bit_or(receiver_bit), 0) AS passing_on"
            )
        )
        .filter("passing_on != 0")
    )
    candidate_edges = hashed_edges.join(candidate_groups, "tag").filter(
        "(sender_bit & passing_on) != 0 AND (receiver_bit & passing_on) != 0"
    )
    return candidate_edges.select(*edges.columns).distinct()


def _orient_by_degree(edges: DataFrame) -> DataFrame:
    """Keep edges between accounts that both send and receive, flagged `uphill` if the receiver has the higher degree.

    Ties are broken by account key.
    """
    degrees = prepare_skew_join_lookup(
        edges.selectExpr(
            *_DAY_AND_AMOUNT,
            "stack(2, sender, true, receiver, false) AS (account, sends)",
        )
        .groupBy(*_DAY_AND_AMOUNT, "account")
        .agg(expr("if(bool_or(sends) AND NOT bool_and(sends), count(*), 0) AS degree"))
        .filter("degree > 0")
    )
    edges_with_degrees = edges
    for endpoint in ("sender", "receiver"):
        edges_with_degrees = edges_with_degrees.join(
            degrees.toDF(*_DAY_AND_AMOUNT, endpoint, f"{endpoint}_degree"),
            [*_DAY_AND_AMOUNT, endpoint],
        )
    is_ascending = "if(sender_degree = receiver_degree, sender < receiver, sender_degree < receiver_degree)"
    return edges_with_degrees.selectExpr(*edges.columns, f"{is_ascending} AS uphill")


def find_round_trips(edges: DataFrame) -> DataFrame:
    """Find directed triangles among transfers with the same date and amount.

    Each triangle is returned once, starting at its lowest account key. It is built only from the incoming and
    outgoing edges of its lowest-degree account, which avoids a quadratic join on the edges of a hub.
    """
    oriented_edges = materialize(
        _orient_by_degree(materialize(_find_candidate_edges(edges)))
    )
    incoming_edges = oriented_edges.filter("NOT uphill").selectExpr(
        *_DAY_AND_AMOUNT, "sender AS x", "receiver AS y"
    )
    outgoing_edges = oriented_edges.filter("uphill").selectExpr(
        *_DAY_AND_AMOUNT, "sender AS y", "receiver AS z"
    )
    closing_edges = oriented_edges.selectExpr(
        *_DAY_AND_AMOUNT, "sender AS z", "receiver AS x"
    )
    return (
        incoming_edges.join(outgoing_edges, [*_DAY_AND_AMOUNT, "y"])
        .join(closing_edges, [*_DAY_AND_AMOUNT, "z", "x"], "left_semi")
        .selectExpr(
            *_DAY_AND_AMOUNT,
            "least(array(x, y, z), array(y, z, x), array(z, x, y)) AS trip",
        )
        .selectExpr(
            *_DAY_AND_AMOUNT,
            "trip[0] AS account_a",
            "trip[1] AS account_b",
            "trip[2] AS account_c",
        )
    )


def circular_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three-account cycles of transfers with the same date and amount."""
    return find_round_trips(transfers(Books.from_folder(spark, data_dir).postings))
