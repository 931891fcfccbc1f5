"""Consistency and referential integrity checks for postings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerhouse.functions.money import to_money, sum_money, multiply_money
from ledgerhouse.marts.lookups import convert_postings_to_roubles
from ledgerhouse.operators.currency import get_daily_rates, with_rate
from ledgerhouse.operators.legs import SIDES, posting_legs
from ledgerhouse.operators.skew import regroupable
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    join_effective_version,
)
from ledgerhouse.schemas import POSTINGS
from ledgerhouse.sources.books import Books

# The two legs of a posting may differ by this many roubles, since each is converted and rounded independently.
BALANCE_TOLERANCE = Decimal("1.00")


def unmatched_posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate, per account, the legs whose account is unknown or has no version valid on the posting date."""
    books = Books.from_folder(spark, data_dir)
    versions = books.accounts.withColumnRenamed("account_rk", "master_rk")
    join_condition = expr(
        "account_rk = master_rk AND on_date BETWEEN data_actual_date AND data_actual_end_date"
    )
    totals = (
        regroupable(
            posting_legs(books.postings).join(versions, join_condition, "left_anti"),
            "account_rk",
        )
        .groupBy("account_rk")
        .agg(
            expr("count(*) AS legs"),
            sum_money("credit_amount"),
            sum_money("debet_amount"),
            expr("min(on_date) AS first_date"),
            expr("max(on_date) AS last_date"),
        )
    )
    return totals.join(
        versions.select("master_rk").distinct(), expr("account_rk = master_rk"), "left"
    ).selectExpr(
        "account_rk",
        "if(master_rk IS NULL, 'unknown_account', 'not_valid') AS reason",
        *totals.columns[1:],
    )


def missing_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per currency and day, the foreign-currency turnover converted at 1 because the rate was missing."""
    books = Books.from_folder(spark, data_dir)
    days = books.booking_days()
    legs = posting_legs(books.postings).filter("amount IS NOT NULL")
    attributes = ["currency_rk", f"{books.conventions.is_rouble} AS is_rub"]
    foreign_legs = join_effective_version(
        legs, books.accounts, ACCOUNT_VERSION_COLUMNS, attributes, days=days
    ).filter("NOT is_rub")
    return (
        with_rate(foreign_legs, get_daily_rates(books.rates, days))
        .filter("rate_missing")
        .transform(regroupable, "currency_rk")
        .groupBy("currency_rk", col("on_date").alias("oper_date"))
        .agg(
            expr("count(*) AS legs"),
            expr("count(DISTINCT account_rk) AS accounts"),
            sum_money("abs(amount)", "gross_amount"),
        )
    )


def double_entry_check(
    spark: SparkSession, data_dir: str, tolerance: Decimal = BALANCE_TOLERANCE
) -> DataFrame:
    """Compare daily debits and credits in roubles, and count incomplete and unbalanced postings."""
    return (
        convert_postings_to_roubles(Books.from_folder(spark, data_dir))
        .selectExpr("*", "debet_amount_rub - credit_amount_rub AS gap")
        .groupBy("oper_date")
        .agg(
            expr("count(*) AS postings"),
            expr("count_if(gap IS NULL) AS incomplete"),
            expr(f"count_if(abs(gap) > {tolerance}) AS unbalanced"),
            sum_money("coalesce(credit_amount_rub, 0)", "credit_rub"),
            sum_money("coalesce(debet_amount_rub, 0)", "debet_rub"),
        )
        .selectExpr("*", f"{to_money('debet_rub - credit_rub')} AS difference")
    )


def unbalanced_postings(
    spark: SparkSession, data_dir: str, tolerance: Decimal = BALANCE_TOLERANCE
) -> DataFrame:
    """Return the postings that fail the double-entry check, each with its likely cause."""
    is_rate_missing = " OR ".join(
        f"({side}_rate_missing AND NOT {side}_is_rub)" for side in SIDES
    )
    cause_expr = f"""CASE WHEN credit_currency_rk IS NULL OR debet_currency_rk IS NULL THEN 'account_not_open'
                     WHEN gap_rub IS NULL THEN 'missing_amount'
                     WHEN credit_currency_rk = debet_currency_rk THEN 'amounts_differ'
                     WHEN credit_is_rub AND debet_is_rub THEN 'amounts_differ'
                     WHEN {is_rate_missing} THEN 'missing_rate'
                     ELSE 'off_market_rate' END"""
    books = Books.from_folder(spark, data_dir)
    return (
        convert_postings_to_roubles(
            books, labels=[f"{books.conventions.is_rouble} AS is_rub"]
        )
        .selectExpr(
            "*", f"{to_money('debet_amount_rub - credit_amount_rub')} AS gap_rub"
        )
        .filter(f"(abs(gap_rub) <= {tolerance}) IS NOT TRUE")
        .selectExpr(*POSTINGS.columns, "gap_rub", f"{cause_expr} AS cause")
    )


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings and the excess turnover they cause. The table has no unique key to prevent them."""
    return (
        Books.from_folder(spark, data_dir)
        .postings.groupBy(*POSTINGS.columns)
        .agg(expr("count(*) AS copies"))
        .filter("copies > 1")
        .selectExpr(
            "*",
            *(
                f"{multiply_money(f'{side}_amount', 'copies - 1')} AS excess_{side}"
                for side in SIDES
            ),
        )
    )
