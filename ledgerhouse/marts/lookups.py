"""Point-in-time master data lookups and posting enrichment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.accounts import LEDGER_ACCOUNT, chart_number
from ledgerhouse.functions.money import convert_currency
from ledgerhouse.operators.currency import get_daily_rates, with_rate
from ledgerhouse.operators.legs import SIDES
from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    CHART_VERSION_COLUMNS,
    CURRENCY_VERSION_COLUMNS,
    join_effective_version,
    filter_valid_on,
)
from ledgerhouse.periods import (
    FIRST_QUARTER,
    FIRST_REPORT_DATE,
    ONE_DAY,
    Period,
    to_sql_date_array,
)
from ledgerhouse.schemas import POSTINGS
from ledgerhouse.sources.books import Books


def convert_postings_to_roubles(
    books: Books, sides: Sequence[str] = SIDES, labels: Sequence[str] = ()
) -> DataFrame:
    """Return one row per posting, adding `<side>_currency_rk` and `<side>_amount_rub` as of its booking date.

    Both are null for a leg whose account has no effective version. `labels` lists additional attributes to
    select from that version. They get the same `<side>_` prefix, as do `rate` and `rate_missing`.
    """
    days = books.booking_days()
    rates = get_daily_rates(books.rates, days)
    default_rate = books.conventions.default_rate
    postings = books.postings
    for side in sides:
        postings = join_effective_version(
            postings,
            books.accounts,
            ACCOUNT_VERSION_COLUMNS,
            ["currency_rk", *labels],
            day="oper_date",
            days=days,
            entity=f"{side}_account_rk",
            how="left",
            prefix=f"{side}_",
        ).drop(f"{side}_valid_to")
    # Join rates last to keep the rouble amounts out of the shuffle for the second account join.
    for side in sides:
        postings = with_rate(
            postings,
            rates,
            default_rate,
            day="oper_date",
            currency=f"{side}_currency_rk",
            name=f"{side}_rate",
        )
        rouble_amount = convert_currency(f"{side}_amount", f"{side}_rate")
        postings = postings.selectExpr(
            "*",
            f"if({side}_currency_rk IS NULL, NULL, {rouble_amount}) AS {side}_amount_rub",
        )
    return postings


def postings_in_roubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings with the currency and rouble amount of both legs."""
    added_columns = (
        "credit_currency_rk",
        "debet_currency_rk",
        "credit_amount_rub",
        "debet_amount_rub",
    )
    return convert_postings_to_roubles(Books.from_folder(spark, data_dir)).select(
        *POSTINGS.columns, *added_columns
    )


def accounts_on_date(
    spark: SparkSession, data_dir: str, day: date = FIRST_REPORT_DATE - ONE_DAY
) -> DataFrame:
    """Return the account versions valid on `day`, with their ledger account, chapter and currency as of that day."""
    books = Books.from_folder(spark, data_dir)
    chapters = filter_valid_on(books.chart, CHART_VERSION_COLUMNS, day).filter(
        "in_force"
    )
    currencies = filter_valid_on(
        books.currencies, CURRENCY_VERSION_COLUMNS, day
    ).filter("in_force")
    return (
        filter_valid_on(books.accounts, ACCOUNT_VERSION_COLUMNS, day)
        .selectExpr("*", f"{chart_number(LEDGER_ACCOUNT)} AS chart_number")
        .join(
            prepare_skew_join_lookup(
                chapters.selectExpr("ledger_account AS chart_number", "chapter")
            ),
            "chart_number",
            "left",
        )
        .join(
            prepare_skew_join_lookup(currencies.select("currency_rk", "code_iso_char")),
            "currency_rk",
            "left",
        )
        .selectExpr(
            "account_rk",
            "data_actual_date",
            "in_force",
            f"{LEDGER_ACCOUNT} AS ledger_account",
            "char_type AS characteristic",
            f"{books.conventions.is_rouble} AS is_rub",
            "chapter",
            "code_iso_char",
        )
    )


def daily_rate_calendar(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER.with_eve
) -> DataFrame:
    """Return one rate per known currency and day. Missing rates default to 1 and are flagged."""
    books = Books.from_folder(spark, data_dir)
    currencies = (
        books.currencies.select("currency_rk")
        .union(books.rates.select("currency_rk"))
        .distinct()
    )
    calendar = currencies.selectExpr(
        "currency_rk", f"explode({to_sql_date_array(period.days)}) AS on_date"
    )
    return with_rate(calendar, get_daily_rates(books.rates, period.days))
