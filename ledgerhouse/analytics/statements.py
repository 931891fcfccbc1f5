"""Account statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.functions.accounts import HAS_VALID_TYPE, IS_ASSET, balance_change
from ledgerhouse.functions.money import to_money
from ledgerhouse.operators.legs import posting_legs
from ledgerhouse.operators.ordering import with_running_totals_per_key
from ledgerhouse.periods import OPENING_DATE, sql_date
from ledgerhouse.sources.books import Books


def account_statements(
    spark: SparkSession, data_dir: str, opening_date: date = OPENING_DATE
) -> DataFrame:
    """Return all entries after the opening date, numbered per account, with counterparty and running balance.

    The account type comes from its latest version. To handle skew, a high-volume account is split across many tasks.
    """
    books = Books.from_folder(spark, data_dir)
    opening_balances_df = books.snapshots.filter(
        f"on_date = {sql_date(opening_date)}"
    ).select("account_rk", "balance_out")
    accounts_df = (
        books.accounts.groupBy("account_rk")
        .agg(
            expr(
                f"max_by(if({HAS_VALID_TYPE}, {IS_ASSET}, NULL), data_actual_date) AS is_asset"
            )
        )
        .filter("is_asset IS NOT NULL")
        .join(opening_balances_df, "account_rk", "left")
    )
    order_cols = ["oper_date", "side", "counterparty_rk", "amount"]
    entries_df = (
        posting_legs(books.postings.filter(f"oper_date > {sql_date(opening_date)}"))
        .filter("amount IS NOT NULL")
        .withColumnRenamed("on_date", "oper_date")
        .select("account_rk", *order_cols)
    )
    running_total_exprs = {
        "entry_no": "1",
        "net_debit": "if(side = 'credit', -amount, amount)",
    }
    balance_sql = to_money(
        f"coalesce(balance_out, 0) + {balance_change('net_debit', 'is_asset')}"
    )
    statements_df = with_running_totals_per_key(
        entries_df, "account_rk", order_cols, running_total_exprs, lookup=accounts_df
    )
    return statements_df.selectExpr(
        "account_rk", "entry_no", *order_cols, f"{balance_sql} AS balance"
    )
