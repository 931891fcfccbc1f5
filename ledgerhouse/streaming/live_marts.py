"""Incrementally update turnover and balances as postings arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.functions.accounts import balance_change
from ledgerhouse.functions.money import to_money
from ledgerhouse.marts.corrected_balances import (
    CORRECTED_BALANCE_MART,
    build_corrected_balances,
)
from ledgerhouse.marts.turnover import (
    CORRECTED_TURNOVER_MART,
    HAS_AMOUNT,
    convert_daily_sums_to_roubles,
)
from ledgerhouse.operators.legs import SIDES, aggregate_daily_sums, posting_legs
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    join_effective_version,
)
from ledgerhouse.periods import FIRST_QUARTER, Period
from ledgerhouse.schemas import MONEY, POSTINGS, POSTING_FEED, TableSpec
from ledgerhouse.sources.books import Books, collect_distinct_days
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming.runner import (
    get_checkpoint_path,
    computed,
    deduplicate_messages,
    has_progress,
    read_stream,
    start_accumulating_stream,
    start_update_stream,
    upsert,
)

LIVE_BALANCES = TableSpec(
    "dm",
    "live_balances",
    {
        "account_rk": "bigint",
        "closed_balance": MONEY,
        "legs": "bigint",
        "live_balance": MONEY,
    },
    key=("account_rk",),
)


def start_turnover(
    postings: DataFrame,
    books: Books,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of postings into the corrected turnover mart, regardless of posting date.

    The mart serves as the streaming state. Each micro-batch reads only the affected days, adds its account-currency
    sums to the stored ones and reconverts the totals. The batch ID is published with the rows, so retries are idempotent.
    """
    mart = warehouse.table(CORRECTED_TURNOVER_MART)
    join_keys = list(mart.spec.key)

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        days = collect_distinct_days(batch_df, "oper_date")
        stored_sums = mart.read(days).selectExpr(
            *join_keys, *(f"{side}_amount AS stored_{side}" for side in SIDES)
        )
        total_exprs = (
            to_money(
                f"coalesce({side}_amount + stored_{side}, {side}_amount, stored_{side})"
            )
            + f" AS {side}_amount"
            for side in SIDES
        )
        updated_sums = (
            aggregate_daily_sums(posting_legs(batch_df))
            .filter(HAS_AMOUNT)
            .join(stored_sums, join_keys, "left")
            .selectExpr(*join_keys, *total_exprs)
        )
        upsert(
            mart, convert_daily_sums_to_roubles(updated_sums, books, days), batch_token
        )

    return start_accumulating_stream(postings, process_batch, mart, trigger_interval)


def start_live_balances(
    feed: DataFrame,
    books: Books,
    warehouse: Warehouse,
    closed_day: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a live balance for each account present in the corrected balance mart on `closed_day`.

    The feed must contain exactly the postings not included in that day's balances, and a resumed job must use the
    same `closed_day`. To start from a different day, truncate `dm/live_balances` first.
    """
    mart = warehouse.table(CORRECTED_BALANCE_MART)
    live_table = warehouse.table(LIVE_BALANCES)
    if closed_day not in mart.days():
        raise ValueError(f"the corrected balances of {closed_day} have not been built")
    balances_with_type = join_effective_version(
        mart.read([closed_day]),
        books.accounts,
        ACCOUNT_VERSION_COLUMNS,
        ["char_type"],
        days=[closed_day],
    )
    closing_balances = materialize(
        balances_with_type.selectExpr(
            "account_rk", "char_type", "balance_out AS closed_balance"
        )
    )
    if not has_progress(warehouse.spark, get_checkpoint_path(live_table)):
        live_table.replace_all(
            closing_balances.selectExpr(
                "*", "0 AS legs", "closed_balance AS live_balance"
            )
        )

    def process_batch(batch_df: DataFrame) -> None:
        with computed(batch_df) as updated_totals:
            affected_balances = closing_balances.join(updated_totals, "account_rk")
            upsert(
                live_table,
                affected_balances.selectExpr(
                    "*",
                    f"closed_balance + {balance_change('net_debit')} AS live_balance",
                ),
            )

    totals = (
        posting_legs(deduplicate_messages(feed.dropna(subset=list(POSTINGS.required))))
        .filter("amount IS NOT NULL")
        .groupBy("account_rk")
        .agg(
            expr("count(*) AS legs"),
            expr("sum(if(is_credit, -amount, amount)) AS net_debit"),
        )
    )
    return start_update_stream(totals, process_batch, live_table, trigger_interval)


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all postings into the corrected turnover mart and return its contents."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    start_turnover(
        read_stream(spark, data_dir, POSTINGS), books, warehouse
    ).awaitTermination()
    return warehouse.table(CORRECTED_TURNOVER_MART).read()


def stream_account_balances(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Build a period's closing balances, apply all available feed messages, and return the live balances."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_corrected_balances(
        books, warehouse, Period.of_day(period.last), opening_date=period.eve
    )
    start_live_balances(
        read_stream(spark, data_dir, POSTING_FEED), books, warehouse, period.last
    ).awaitTermination()
    return warehouse.table(LIVE_BALANCES).read()
