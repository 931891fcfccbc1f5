"""Daily turnover: credit and debit per account and day, in the account's currency and in roubles.

The *standard* mart follows the bank's legacy rules, including their known quirks, so that its figures match
historical filings. The *corrected* mart implements the intended behaviour of those rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.money import convert_currency
from ledgerhouse.marts.builds import publish_days
from ledgerhouse.marts.lineage import fingerprint_turnover_inputs
from ledgerhouse.operators.currency import get_daily_rates, with_rate
from ledgerhouse.operators.legs import SIDES, aggregate_daily_sums, posting_legs
from ledgerhouse.operators.sizing import (
    measure_scan,
    with_partition_sizing,
    repartition_groups,
    copartition_lookup,
)
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    join_effective_version,
)
from ledgerhouse.periods import build_date_predicate
from ledgerhouse.schemas import TURNOVER_MART
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.run_log import TURNOVER_BUILD
from ledgerhouse.sources.warehouse import Warehouse

CORRECTED_TURNOVER_MART = replace(
    TURNOVER_MART, name="dm_account_turnover_corrected_f", key=("on_date", "account_rk")
)
CORRECTED_TURNOVER_BUILD = "FILL_CORRECTED_TURNOVER"

# The standard mart checks the debit only when the credit is null: a credit <= 0 drops the row regardless of the debit.
STANDARD_MART_FILTER = "coalesce(credit_amount, debet_amount) > 0"
HAS_AMOUNT = "coalesce(credit_amount, debet_amount) IS NOT NULL"
NET_DEBIT = "coalesce(debet_amount[_rub], 0) - coalesce(credit_amount[_rub], 0)"


def get_legs_on(books: Books, days: Sequence[date]) -> DataFrame:
    """Return the posting legs booked on the given days."""
    return posting_legs(
        books.postings.filter(build_date_predicate("oper_date", days)), books.scope
    )


def _with_rouble_amounts(
    daily_sums: DataFrame, books: Books, days: Sequence[date]
) -> DataFrame:
    sums_with_rates = with_rate(
        daily_sums,
        get_daily_rates(books.rates, days, books.scope),
        books.conventions.default_rate,
    )
    return sums_with_rates.selectExpr(
        *daily_sums.columns,
        *(
            f"{convert_currency(f'{side}_amount')} AS {side}_amount_rub"
            for side in SIDES
        ),
    )


def compute_standard_turnover(
    books: Books,
    days: Sequence[date],
    *,
    n_legs: int = 0,
    fullest_task: int | None = None,
) -> DataFrame:
    """Compute standard turnover: one row per qualifying account-day and account version, ignoring validity dates."""
    account_keys = [*books.scope, "account_rk"]
    legs = get_legs_on(books, days)
    daily_sums = aggregate_daily_sums(
        legs, books.scope, n_legs=n_legs, fullest_task=fullest_task
    ).filter(STANDARD_MART_FILTER)
    versions = books.accounts.select(*account_keys, "currency_rk")
    return _with_rouble_amounts(
        daily_sums.join(versions, account_keys), books, days
    ).select(*books.scope, *TURNOVER_MART.columns)


def convert_daily_sums_to_roubles(
    daily_sums: DataFrame,
    books: Books,
    days: Sequence[date],
    labels: Sequence[str] = (),
    *,
    n_legs: int = 0,
) -> DataFrame:
    """Add rouble amounts to the daily sums, dropping rows with no effective account version.

    `labels` lists attributes to select from that version in addition to `currency_rk`. If given, `n_legs` is the
    number of aggregated legs and determines the partition count for the join.
    """
    accounts = copartition_lookup(books.accounts, "account_rk", n_legs)
    daily_sums = repartition_groups(daily_sums, "account_rk", n_legs)
    matched_sums = join_effective_version(
        daily_sums,
        accounts,
        ACCOUNT_VERSION_COLUMNS,
        ["currency_rk", *labels],
        days=days,
    )
    return _with_rouble_amounts(matched_sums, books, days)


def compute_corrected_turnover(
    books: Books, days: Sequence[date], labels: Sequence[str] = ()
) -> DataFrame:
    """Compute corrected turnover with `labels`: one row per account-day with a non-null amount of any sign."""
    legs = get_legs_on(books, days)
    n_legs = legs.count()
    return convert_daily_sums_to_roubles(
        aggregate_daily_sums(legs, n_legs=n_legs).filter(HAS_AMOUNT),
        books,
        days,
        labels,
        n_legs=n_legs,
    )


def build_turnover(books: Books, warehouse: Warehouse, days: Sequence[date]) -> None:
    """Rebuild the standard mart for the given days in a single job."""
    with warehouse.log.watching(TURNOVER_BUILD) as start_time:
        input_fingerprints = fingerprint_turnover_inputs(books, days)
        n_legs, max_task_rows = measure_scan(get_legs_on(books, days))
        turnover = compute_standard_turnover(
            books, days, n_legs=n_legs, fullest_task=max_task_rows
        )
        with with_partition_sizing(warehouse.spark, n_legs):
            publish_days(
                warehouse,
                TURNOVER_MART,
                turnover,
                days,
                TURNOVER_BUILD,
                start_time,
                built_from=input_fingerprints,
            )


def build_corrected_turnover(
    books: Books, warehouse: Warehouse, days: Sequence[date]
) -> None:
    """Rebuild the corrected mart for the given days in a single job."""
    with warehouse.log.watching(CORRECTED_TURNOVER_BUILD) as start_time:
        turnover = compute_corrected_turnover(books, days)
        publish_days(
            warehouse,
            CORRECTED_TURNOVER_MART,
            turnover,
            days,
            CORRECTED_TURNOVER_BUILD,
            start_time,
        )


def account_turnover_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard turnover mart for every booking day, and return the stored table."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_turnover(books, warehouse, books.booking_days())
    return warehouse.table(TURNOVER_MART).read()


def account_turnover_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected turnover mart for every booking day, and return the stored table."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_corrected_turnover(books, warehouse, books.booking_days())
    return warehouse.table(CORRECTED_TURNOVER_MART).read()
