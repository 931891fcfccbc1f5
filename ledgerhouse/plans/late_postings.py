"""Apply late-arriving postings for already closed days to the stored marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.functions.accounts import HAS_VALID_TYPE
from ledgerhouse.marts.balances import fill_idle_days
from ledgerhouse.marts.corrected_balances import (
    CORRECTED_BALANCE_MART,
    compute_balance_intervals,
    build_corrected_balances,
    get_latest_balances,
    measure_legs,
)
from ledgerhouse.marts.lineage import (
    fingerprint_corrected_balance_inputs,
    find_stale_days,
)
from ledgerhouse.marts.turnover import build_turnover
from ledgerhouse.operators.legs import posting_legs
from ledgerhouse.operators.sizing import (
    ScanSize,
    with_partition_sizing,
    repartition_by_key,
)
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    build_effective_intervals,
)
from ledgerhouse.periods import FIRST_QUARTER, Period, build_date_predicate, sql_date
from ledgerhouse.schemas import MONEY, POSTINGS, POSTING_FEED, TURNOVER_MART, TableSpec
from ledgerhouse.sources.books import Books, collect_distinct_days
from ledgerhouse.sources.inputs import read_input
from ledgerhouse.sources.run_log import OK, LogEntry, utc_now
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.updates import upsert
from ledgerhouse.sources.warehouse import Warehouse

_KEY = CORRECTED_BALANCE_MART.key

RESTATEMENT = "RESTATE_CORRECTED_BALANCE"
RESTATED_BALANCES = TableSpec(
    "logs",
    "restated_balances",
    {
        "on_date": "date",
        "account_rk": "bigint",
        **dict.fromkeys(
            ("old_balance", "new_balance", "old_balance_rub", "new_balance_rub"), MONEY
        ),
    },
    key=_KEY,
)


def feed_postings(feed: DataFrame) -> DataFrame:
    """Extract postings from a feed, dropping duplicate messages and those missing a date or either account."""
    return (
        feed.dropna(subset=list(POSTINGS.required)).distinct().select(*POSTINGS.columns)
    )


def _with_late_postings(books: Books, late_postings: DataFrame) -> Books:
    return books.with_table(POSTINGS, books.postings.unionByName(late_postings))


def rebuild_affected_days(
    books: Books, warehouse: Warehouse, late_postings: DataFrame
) -> list[date]:
    """Rebuild the standard turnover mart for days with late postings and return those days.

    `late_postings` must contain every posting missing from `books`, not just those new since the last rebuild.
    """
    days = collect_distinct_days(late_postings, "oper_date")
    if days:
        build_turnover(_with_late_postings(books, late_postings), warehouse, days)
    return days


def _read_earlier_balances(
    books: Books, mart: Table, accounts: DataFrame, period: Period, size: ScanSize
) -> DataFrame:
    """Read stored balances of `accounts` before `period`, including the latest for each account open during it.

    The latest balance is on `period.eve` unless the account reopens. In that case its version history gives the closing
    date, provided the earlier days were built from the same `books`. If any are stale, all earlier days are read.
    """
    prior_period = Period(min(mart.days()), period.eve)
    prior_day = sql_date(period.eve)
    if find_stale_days(
        mart,
        fingerprint_corrected_balance_inputs(
            books, prior_period.first, prior_period.last
        ),
    ):
        return mart.read(prior_period.days).join(accounts, "account_rk", "left_semi")
    versions = repartition_by_key(books.accounts, "account_rk", size.n_rows)
    reopened = materialize(
        build_effective_intervals(
            versions,
            ACCOUNT_VERSION_COLUMNS,
            ["char_type"],
            Period(prior_period.first, period.last),
        )
        .filter(HAS_VALID_TYPE)
        .groupBy("account_rk")
        .agg(
            expr(f"max(if(valid_from <= {prior_day}, valid_to, NULL)) AS on_date"),
            expr("max(valid_to) AS open_until"),
        )
        .filter(f"on_date < {prior_day} AND open_until > {prior_day}")
        .join(accounts, "account_rk", "left_semi")
    )
    balances_at_closure = mart.read(collect_distinct_days(reopened, "on_date")).join(
        reopened, list(_KEY), "left_semi"
    )
    return (
        mart.read([period.eve])
        .join(accounts, "account_rk", "left_semi")
        .unionByName(balances_at_closure)
    )


def _compute_changed_balances(
    books: Books, mart: Table, accounts: DataFrame, period: Period, size: ScanSize
) -> DataFrame:
    """Recompute `accounts` over `period` from their latest prior stored balances and return the changed rows."""
    stored_balances = mart.read(period.days).join(accounts, "account_rk", "left_semi")
    last_balances = get_latest_balances(
        _read_earlier_balances(books, mart, accounts, period, size)
    )
    intervals = compute_balance_intervals(
        books, period, only=accounts, last_balances=last_balances, size=size
    )
    new_balances = fill_idle_days(intervals).selectExpr(
        *_KEY, "balance_out AS new_balance", "balance_out_rub AS new_balance_rub"
    )
    old_balances = stored_balances.selectExpr(
        *_KEY, "balance_out AS old_balance", "balance_out_rub AS old_balance_rub"
    )
    # Force a sort-merge join: repeated balances compress so well that Spark may broadcast a mart that is too large.
    joined = old_balances.hint("merge").join(new_balances, list(_KEY))
    return joined.filter(
        "old_balance != new_balance OR old_balance_rub != new_balance_rub"
    )


def restate_corrected_balances(
    books: Books, warehouse: Warehouse, late_postings: DataFrame, period: Period
) -> None:
    """Restate a stored period of the corrected balance mart to include late postings.

    Only affected accounts are recomputed, starting from the earliest late posting, and only changed days are
    rewritten. Old and new values are upserted into `logs/restated_balances` first, so a run interrupted between
    the two writes can be retried. `late_postings` must contain every posting missing from `books`.
    """
    late_postings = materialize(late_postings.filter(period.holds("oper_date")))
    late_days = collect_distinct_days(late_postings, "oper_date")
    if not late_days:
        return
    restated_period = Period(late_days[0], period.last)
    mart = warehouse.table(CORRECTED_BALANCE_MART)
    if missing_days := set(restated_period.with_eve.days) - mart.days():
        raise ValueError(
            f"cannot restate from {restated_period.first}: the balances of {min(missing_days)} have not been built"
        )
    with warehouse.log.watching(RESTATEMENT) as start_time:
        affected_accounts = posting_legs(late_postings).select("account_rk").distinct()
        books = _with_late_postings(books, late_postings)
        size = measure_legs(books, restated_period, with_eve=False)
        with with_partition_sizing(warehouse.spark, size.n_rows):
            changes = materialize(
                _compute_changed_balances(
                    books, mart, affected_accounts, restated_period, size
                )
            )
        if n_changed := changes.count():
            upsert(warehouse.table(RESTATED_BALANCES), changes)
            upsert(
                mart,
                changes.selectExpr(
                    *_KEY,
                    "new_balance AS balance_out",
                    "new_balance_rub AS balance_out_rub",
                ),
            )
        warehouse.log.append(
            [
                LogEntry(
                    RESTATEMENT,
                    start_time,
                    utc_now(),
                    OK,
                    n_changed,
                    for_date=restated_period.first,
                )
            ]
        )


def rebuild_turnover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the turnover mart, apply the feed's postings, and return the mart with rebuilt days flagged."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_turnover(books, warehouse, books.booking_days())
    rebuilt_days = rebuild_affected_days(
        books, warehouse, feed_postings(read_input(spark, data_dir, POSTING_FEED))
    )
    return (
        warehouse.table(TURNOVER_MART)
        .read()
        .selectExpr("*", f"{build_date_predicate('on_date', rebuilt_days)} AS rebuilt")
    )


def restate_balances(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Build the corrected balances, restate them for the feed's backdated postings, and return the changes."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_corrected_balances(books, warehouse, period.with_eve, opening_date=period.eve)
    restate_corrected_balances(
        books,
        warehouse,
        feed_postings(read_input(spark, data_dir, POSTING_FEED)),
        period,
    )
    return warehouse.table(RESTATED_BALANCES).read()
