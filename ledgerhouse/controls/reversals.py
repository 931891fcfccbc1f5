"""Match reversals one-to-one to the postings they cancel, in FIFO order.

A reversal has a negative credit amount. It can cancel a posting between the same accounts with both amounts
negated, booked on or before the reversal date. Identical postings on the same day are interchangeable, so matching
uses daily counts rather than row pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from ledgerhouse.operators.skew import repeat_rows
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

# Columns that match a reversal to its original. The amounts have the original's sign.
_MATCH_KEY = ("credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")


def _daily_counts(postings: DataFrame) -> DataFrame:
    """Count originals and reversals per day for each match key with at least one reversal."""
    reversals = postings.filter("credit_amount < 0").withColumns(
        {name: expr(f"-{name}") for name in ("credit_amount", "debet_amount")}
    )
    # Hashes stay small enough to broadcast at much larger volumes than full keys.
    # A collision is harmless: it only retains a key with no reversals.
    key_hash = xxhash64(*_MATCH_KEY)
    reversal_hashes = materialize(
        reversals.select(key_hash.alias("reversed_kind")).distinct()
    )
    has_reversal = key_hash == col("reversed_kind")
    originals = postings.filter("credit_amount > 0").join(
        reversal_hashes, has_reversal, "left_semi"
    )
    return (
        originals.withColumn("is_reversal", lit(False))
        .unionByName(reversals.withColumn("is_reversal", lit(True)))
        .groupBy(*_MATCH_KEY, "oper_date")
        .agg(
            expr("count_if(NOT is_reversal) AS originals"),
            expr("count_if(is_reversal) AS reversals"),
        )
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Return every reversal with the `original_date` of its matched posting, or null if it is unmatched."""
    window_spec = f"PARTITION BY {', '.join(_MATCH_KEY)} ORDER BY oper_date"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    # Number each key's originals by date. Reversals that arrive when the queue is empty are never matched. Their
    # cumulative count is the running maximum of cumulative reversals minus cumulative originals, floored at zero.
    queue = (
        _daily_counts(postings)
        .selectExpr(
            "*",
            f"sum(originals) {running_window} AS offered",
            f"sum(reversals) {running_window} AS wanted",
        )
        .selectExpr(
            "*",
            f"wanted - greatest(0, max(wanted - offered) {running_window}) AS taken",
        )
        .selectExpr(
            "*",
            f"lag(taken, 1, 0) OVER ({window_spec}) AS taken_before",
            # One element per day.
            f"collect_list(struct(oper_date AS day, offered - originals AS after, offered AS upto)) {running_window} AS offers",
        )
        .filter("reversals > 0")
    )
    matched_expr = """transform(offers, offer -> struct(offer.day AS original_date,
                           least(offer.upto, taken) - greatest(offer.after, taken_before) AS copies))"""
    unmatched_expr = "struct(CAST(NULL AS date) AS original_date, reversals - (taken - taken_before) AS copies)"
    match_counts = queue.selectExpr(
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "-credit_amount AS credit_amount",
        "-debet_amount AS debet_amount",
        f"inline(array_append({matched_expr}, {unmatched_expr}))",
    )
    return repeat_rows(match_counts, "copies").drop("copies", "copy_no")


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reversal with the date of the original posting that it cancels."""
    return match_reversals(Books.from_folder(spark, data_dir).postings)
