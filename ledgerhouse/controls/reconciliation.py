"""Reconcile the marts with the postings and with the source system's balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.functions.money import to_money
from ledgerhouse.marts.corrected_balances import compute_balance_intervals
from ledgerhouse.marts.turnover import HAS_AMOUNT, STANDARD_MART_FILTER
from ledgerhouse.operators.legs import aggregate_daily_sums, posting_legs
from ledgerhouse.periods import FIRST_QUARTER, Period
from ledgerhouse.sources.books import Books


def turnover_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-days that the standard turnover mart drops or duplicates, with the reason."""
    books = Books.from_folder(spark, data_dir)
    legs = posting_legs(books.postings)
    daily_sums = aggregate_daily_sums(legs, n_legs=legs.count()).filter(HAS_AMOUNT)
    version_counts = books.accounts.groupBy("account_rk").agg(
        expr("count(*) AS versions")
    )
    reason_expr = "CASE WHEN versions IS NULL THEN 'unknown_account' WHEN mart_rows = 0 THEN 'filtered' ELSE 'repeated' END"
    return (
        daily_sums.join(version_counts, "account_rk", "left")
        .selectExpr(
            "*", f"if({STANDARD_MART_FILTER}, coalesce(versions, 0), 0) AS mart_rows"
        )
        .filter("mart_rows != 1")
        .selectExpr(*daily_sums.columns, "mart_rows", f"{reason_expr} AS reason")
    )


def snapshot_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Compare each balance reported by the source system in a period with the balance computed from postings."""
    books = Books.from_folder(spark, data_dir)
    reported = books.snapshots.filter(period.holds("on_date")).selectExpr(
        "on_date", "account_rk", "balance_out AS reported"
    )
    computed = compute_balance_intervals(
        books, period, only=reported.select("account_rk")
    ).selectExpr(
        "account_rk AS computed_rk",
        "on_date AS first_day",
        "last_day",
        "balance_out AS computed",
    )
    status_expr = """CASE WHEN computed IS NULL THEN 'not_computed'
                     WHEN reported IS NULL THEN 'not_reported'
                     WHEN abs(difference) < 0.01 THEN 'match'
                     ELSE 'break' END"""
    return (
        reported.join(
            computed,
            expr("account_rk = computed_rk AND on_date BETWEEN first_day AND last_day"),
            "left",
        )
        .selectExpr(
            *reported.columns,
            "computed",
            f"{to_money('reported - computed')} AS difference",
        )
        .selectExpr("*", f"{status_expr} AS status")
    )
