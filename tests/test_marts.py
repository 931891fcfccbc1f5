"""Test the business rules of the turnover, balance and Form 101 marts on ledgers small enough to verify by hand."""

from datetime import date

import pytest

from ledgerhouse.errors import BlockedAccountsError
from ledgerhouse.functions.accounts import ASSET, LIABILITY
from ledgerhouse.marts.balances import (
    BLOCKED_ACCOUNTS,
    build_balances,
    fill_idle_days,
    roll_forward,
    seed_balances,
)
from ledgerhouse.marts.corrected_balances import (
    CORRECTED_BALANCE_MART,
    compute_balance_intervals,
    build_corrected_balances,
)
from ledgerhouse.marts.trial_balance import (
    NON_NUMERIC_ACCOUNTS,
    build_form_101,
    build_marts_and_form_101,
    compute_corrected_form_101,
    compute_standard_form_101,
)
from ledgerhouse.marts.turnover import (
    build_turnover,
    compute_corrected_turnover,
    compute_standard_turnover,
)
from ledgerhouse.periods import OPENING_DATE, Period
from ledgerhouse.schemas import BALANCE_MART, FORM_101, POSTINGS, TURNOVER_MART
from tests.awkward_data import generate_edge_case_tables
from tests.support import account, assert_rows_equal, create_books, create_df, rows_of

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))
FIRST_DAYS = Period(date(2018, 1, 1), date(2018, 1, 4))
UNKNOWN_ACCOUNT_RK = 999


def ledger_account(account_number, chapter="А", start="2017-01-01"):
    return (chapter, *[None] * 6, account_number, None, None, start, None)


def snapshot_row(rk, amount, currency=1):
    return (OPENING_DATE, rk, currency, amount)


def debit_posting_row(day, rk, amount):
    return (date(2018, 1, day), UNKNOWN_ACCOUNT_RK, rk, amount, amount)


def compute_standard_balances(books, period):
    return roll_forward(
        books,
        period,
        seed_balances(books, OPENING_DATE),
        compute_standard_turnover(books, period.days),
    )


def build_standard_report(books):
    balances_df = seed_balances(books, OPENING_DATE).unionByName(
        compute_standard_balances(books, JANUARY)
    )
    return compute_standard_form_101(
        books, [JANUARY], balances_df, compute_standard_turnover(books, JANUARY.days)
    )


def test_builds_monthly_form_101_end_to_end(spark, warehouse):
    books = create_books(
        spark,
        md_account_d=[
            account(1),
            account(2, currency=2, code="840"),
            account(3, LIABILITY, ledger="30220", code="810"),
            account(4, ledger="TMP01"),
        ],
        ft_balance_f=[
            snapshot_row(1, 1000),
            snapshot_row(2, 10, currency=2),
            snapshot_row(3, 500),
            snapshot_row(4, 7),
        ],
        ft_posting_f=[
            ("2018-01-09", 3, 1, 200, 200),
            ("2018-01-10", 1, 2, "114.09", 2),
        ],
        md_exchange_rate_d=[
            ("2017-12-31", "2018-01-09", 2, "57.6002", "840"),
            ("2018-01-10", None, 2, "57.0463", "840"),
        ],
        md_ledger_account_s=[ledger_account(30102), ledger_account(30220)],
    )
    build_marts_and_form_101(books, warehouse, date(2018, 2, 1))

    month_bounds = (JANUARY.first, JANUARY.last)
    assert_rows_equal(
        warehouse.table(FORM_101).read(),
        [
            (
                *month_bounds,
                "А",
                "30102",
                ASSET,
                1000,
                576,
                1576,
                200,
                "114.0926",
                "314.0926",
            )
            + ("114.09", 0, "114.09", "1085.91", "690.09", 1776),
            (
                *month_bounds,
                "А",
                "30220",
                LIABILITY,
                500,
                0,
                500,
                None,
                0,
                None,
                200,
                0,
                200,
                700,
                0,
                700,
            ),
            (*month_bounds, None, "TMP01", ASSET, 7, 0, 7, *[None] * 6, 7, 0, 7),
        ],
    )
    assert_rows_equal(
        warehouse.table(NON_NUMERIC_ACCOUNTS).read().select("account_rk"), [(4,)]
    )
    log_df = warehouse.log.read().filter("for_date IN ('2018-01-09', '2018-02-01')")
    assert_rows_equal(
        log_df.select("process_name", "status", "rows_processed"),
        [
            ("P_FILL_ACCOUNT_TURNOVER", "ok", 2),
            ("P_FILL_ACCOUNT_BALANCE for 2018-01-09", "ok", 4),
            ("FILL_F101_ROUND_F for 2018-02-01", "ok", 3),
        ],
    )


def test_report_requires_first_of_month_and_covers_previous_month(spark, warehouse):
    assert Period.reported_on(date(2020, 3, 1)) == Period(
        date(2020, 2, 1), date(2020, 2, 29)
    )
    with pytest.raises(ValueError, match="first day"):
        build_form_101(create_books(spark), warehouse, [date(2018, 2, 15)])


def test_only_standard_turnover_excludes_days_with_non_positive_credit(spark):
    amounts_by_account = {
        1: (0, 9),
        2: (-1, 9),
        3: (None, -1),
        4: (None, 9),
        5: (1, -9),
        6: (None, None),
    }
    books = create_books(
        spark,
        md_account_d=[account(rk) for rk in amounts_by_account],
        ft_posting_f=[
            ("2018-01-01", rk, rk, *amounts)
            for rk, amounts in amounts_by_account.items()
        ],
    )
    assert_rows_equal(
        compute_standard_turnover(books, JANUARY.days).select("account_rk"), zip([4, 5])
    )
    assert_rows_equal(
        compute_corrected_turnover(books, JANUARY.days).select("account_rk"),
        zip([1, 2, 3, 4, 5]),
    )


def test_two_account_versions_quadruple_turnover_only_in_standard_report(spark):
    books = create_books(
        spark,
        md_account_d=[account(1, end="2018-01-15"), account(1, start="2018-01-16")],
        ft_balance_f=[snapshot_row(1, 0)],
        ft_posting_f=[debit_posting_row(9, 1, 10)],
    )
    assert_rows_equal(
        build_standard_report(books).select("turn_deb_total", "balance_out_total"),
        [(40, 20)],
    )
    assert_rows_equal(
        compute_corrected_form_101(books, [JANUARY], OPENING_DATE).select(
            "turn_deb_total", "balance_out_total"
        ),
        [(10, 10)],
    )


def test_only_standard_report_fans_out_mixed_types_and_drops_closed_ledger_accounts(
    spark,
):
    books = create_books(
        spark,
        md_account_d=[
            account(1),
            account(2, LIABILITY),
            account(3, ledger="40000", end="2018-01-15"),
        ],
        ft_balance_f=[snapshot_row(rk, 5) for rk in (1, 2, 3)],
        ft_posting_f=[debit_posting_row(9, rk, 1) for rk in (1, 2, 3)],
    )
    assert_rows_equal(
        build_standard_report(books).groupBy("ledger_account").count(), [("30102", 8)]
    )
    assert_rows_equal(
        compute_corrected_form_101(books, [JANUARY], OPENING_DATE).select(
            "ledger_account", "balance_in_total", "balance_out_total"
        ),
        [("30102", 5, 6), ("30102", 5, 4), ("40000", 5, None)],
    )


def test_balances_are_rounded_daily_and_never_revalued(spark):
    books = create_books(
        spark,
        md_account_d=[account(1, currency=2, code="840")],
        ft_balance_f=[snapshot_row(1, 10, currency=2)],
        ft_posting_f=[
            debit_posting_row(day, 1, amount)
            for day, amount in enumerate(["0.005", "0.004", "0.004", "20.005"], start=1)
        ],
        md_exchange_rate_d=[
            ("2017-01-01", None, 2, 2, "840"),
            ("2018-01-04", None, 2, 3, "840"),
        ],
    )
    closing_balances = [
        ("10.01", "20.01"),
        ("10.01", "20.02"),
        ("10.01", "20.03"),
        ("30.02", "80.05"),
    ]
    assert_rows_equal(
        compute_standard_balances(books, FIRST_DAYS),
        [(day, 1, *amounts) for day, amounts in zip(FIRST_DAYS.days, closing_balances)],
    )


def test_overlapping_asset_and_liability_versions_carry_forward_minimum_balance(spark):
    books = create_books(
        spark,
        md_account_d=[account(1), account(1, LIABILITY, start="2017-06-01")],
        ft_balance_f=[snapshot_row(1, 10)],
        ft_posting_f=[debit_posting_row(1, 1, 3)],
    )
    balances_df = compute_standard_balances(
        books, Period(date(2018, 1, 1), date(2018, 1, 2))
    ).selectExpr("day(on_date)", "balance_out")
    assert_rows_equal(balances_df, [(1, 13), (1, 7), (2, 7), (2, 7)])


def test_roll_forward_propagates_null_rouble_balance(spark):
    books = create_books(
        spark, md_account_d=[account(1)], ft_posting_f=[debit_posting_row(2, 1, 3)]
    )
    opening_df = create_df(spark, BALANCE_MART.columns, [(OPENING_DATE, 1, 10, None)])
    balances_df = roll_forward(
        books, FIRST_DAYS, opening_df, compute_standard_turnover(books, FIRST_DAYS.days)
    )
    assert_rows_equal(
        balances_df,
        [
            (day, 1, amount, None)
            for day, amount in zip(FIRST_DAYS.days, [10, 13, 13, 13])
        ],
    )


@pytest.fixture
def troubled_books(spark):
    """Return books where account 1 is valid, 2 opens late, 3 has a bad type (Latin "A") and 4 has a validity gap."""
    return create_books(
        spark,
        md_account_d=[
            account(1),
            account(2, start="2018-01-03"),
            account(3, "A"),
            account(4, end="2018-01-01"),
            account(4, start="2018-01-04"),
        ],
        ft_balance_f=[snapshot_row(rk, 5) for rk in (1, 2, 3, 4)],
        ft_posting_f=[
            debit_posting_row(2, 4, 100),
            debit_posting_row(4, 4, 1),
            debit_posting_row(4, 2, 1),
        ],
    )


def test_blocked_accounts_are_excluded_and_reported(troubled_books, warehouse):
    build_balances(troubled_books, warehouse, FIRST_DAYS.with_eve, from_postings=True)
    assert_rows_equal(
        warehouse.table(BALANCE_MART).read([FIRST_DAYS.last]).select("account_rk"),
        [(1,)],
    )
    assert_rows_equal(
        warehouse.table(BLOCKED_ACCOUNTS).read().drop("run_from"),
        [
            (2, "2018-01-03", "no_previous_balance", 2),
            (3, "2018-01-01", "bad_char_type", 4),
            (4, "2018-01-04", "no_previous_balance", 1),
        ],
    )


def test_strict_mode_fails_before_writing_balances(troubled_books, warehouse):
    with pytest.raises(BlockedAccountsError, match="3 on 2018-01-01: bad_char_type"):
        build_balances(
            troubled_books,
            warehouse,
            FIRST_DAYS.with_eve,
            strict=True,
            from_postings=True,
        )
    assert not warehouse.table(BALANCE_MART).days()
    assert_rows_equal(warehouse.log.read().select("status"), [("FAILED",)])


def test_corrected_balances_start_new_accounts_at_zero_and_resume_after_validity_gap(
    troubled_books,
):
    balances_df = fill_idle_days(
        compute_balance_intervals(troubled_books, FIRST_DAYS)
    ).filter("account_rk > 1")
    assert_rows_equal(
        balances_df.selectExpr("account_rk", "day(on_date)", "balance_out"),
        [(2, 3, 0), (2, 4, 1), (4, 31, 5), (4, 1, 5), (4, 4, 6)],
    )


def test_daily_incremental_balances_match_full_range_computation(spark, warehouse):
    books = create_books(spark, **generate_edge_case_tables(seed=2))
    build_turnover(books, warehouse, FIRST_DAYS.days)
    for day in FIRST_DAYS.with_eve.days:
        build_balances(books, warehouse, Period.of_day(day))
    assert rows_of(warehouse.table(BALANCE_MART).read(FIRST_DAYS.days)) == rows_of(
        compute_standard_balances(books, FIRST_DAYS)
    )


def test_incremental_corrected_build_uses_only_current_day_postings(
    troubled_books, warehouse
):
    build_corrected_balances(
        troubled_books, warehouse, Period(OPENING_DATE, date(2018, 1, 2))
    )
    for day in FIRST_DAYS.days[2:]:
        # Add a backdated posting that would change the balances if earlier days were reprocessed.
        modified_postings_df = troubled_books.postings.union(
            create_df(warehouse.spark, POSTINGS.columns, [debit_posting_row(1, 1, 999)])
        )
        build_corrected_balances(
            troubled_books.with_table(POSTINGS, modified_postings_df),
            warehouse,
            Period.of_day(day),
        )
    full_range_df = fill_idle_days(
        compute_balance_intervals(troubled_books, FIRST_DAYS)
    )
    assert rows_of(warehouse.table(CORRECTED_BALANCE_MART).read()) == rows_of(
        full_range_df.select(*BALANCE_MART.columns)
    )


def test_corrected_report_resumes_from_stored_balances(spark, warehouse):
    books = create_books(spark, **generate_edge_case_tables(seed=2))
    february = Period.reported_on(date(2018, 3, 1))
    build_corrected_balances(books, warehouse, JANUARY.with_eve)
    february_books = books.with_table(
        POSTINGS, books.postings.filter(february.holds("oper_date"))
    )
    resumed_df = compute_corrected_form_101(
        february_books,
        [february],
        OPENING_DATE,
        warehouse.table(CORRECTED_BALANCE_MART),
    )
    assert rows_of(resumed_df) == rows_of(
        compute_corrected_form_101(books, [february], OPENING_DATE)
    )


def test_turnover_rebuild_clears_partition_when_result_is_empty(spark, warehouse):
    postings = [debit_posting_row(1, 1, 5), debit_posting_row(2, 1, 7)]
    build_turnover(
        create_books(spark, md_account_d=[account(1)], ft_posting_f=postings),
        warehouse,
        FIRST_DAYS.days,
    )
    books_with_reversals = create_books(
        spark,
        md_account_d=[account(1)],
        ft_posting_f=[
            *postings,
            debit_posting_row(1, 1, -5),
            debit_posting_row(2, 1, -7),
        ],
    )
    build_turnover(books_with_reversals, warehouse, [date(2018, 1, 1)])
    assert_rows_equal(
        warehouse.table(TURNOVER_MART).read(), [("2018-01-02", 1, None, None, 7, 7)]
    )
