"""Split double-entry postings into credit and debit legs, and aggregate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerhouse.functions.money import sum_money
from ledgerhouse.operators.sizing import split_large_scans

SIDES = ("credit", "debet")


def posting_legs(postings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Explode each posting into a credit row and a debit row in a single scan.

    The leg's native-currency amount is in `amount` and in either `credit_amount` or `debet_amount`; the other is null.
    """
    return postings.selectExpr(
        "*", "explode(array(true, false)) AS is_credit"
    ).selectExpr(
        *scope,
        "oper_date AS on_date",
        "if(is_credit, credit_account_rk, debet_account_rk) AS account_rk",
        "if(is_credit, debet_account_rk, credit_account_rk) AS counterparty_rk",
        "is_credit",
        "if(is_credit, 'credit', 'debet') AS side",
        "if(is_credit, credit_amount, debet_amount) AS amount",
        "if(is_credit, credit_amount, NULL) AS credit_amount",
        "if(is_credit, NULL, debet_amount) AS debet_amount",
    )


def aggregate_daily_sums(
    legs: DataFrame,
    scope: Sequence[str] = (),
    *,
    n_legs: int = 0,
    fullest_task: int | None = None,
) -> DataFrame:
    """Sum native-currency credits and debits per account and day. A side with no amounts is null.

    Partial aggregation before the shuffle reduces each account to one row per day and task, which avoids skew.
    If the row count `n_legs` is given, oversized scan partitions are split first. `measure_scan` returns it along
    with `fullest_task`, the largest partition's row count; passing both saves a scan of the legs.
    """
    group_keys = [*scope, "on_date", "account_rk"]
    legs = split_large_scans(legs, group_keys, n_legs, fullest_task)
    return legs.groupBy(*group_keys).agg(
        sum_money("credit_amount"), sum_money("debet_amount")
    )
