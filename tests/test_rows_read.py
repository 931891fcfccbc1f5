"""Tests that builds avoid redundant scans of postings and stored results."""

import uuid
from collections import Counter
from datetime import date

import pytest

from ledgerhouse.marts.balances import build_balances
from ledgerhouse.marts.corrected_balances import (
    account_balance_corrected,
    build_corrected_balances,
)
from ledgerhouse.marts.turnover import build_turnover
from ledgerhouse.operators import sizing
from ledgerhouse.periods import FIRST_QUARTER, Period
from ledgerhouse.plans.late_postings import (
    RESTATED_BALANCES,
    restate_corrected_balances,
)
from ledgerhouse.schemas import BALANCE_MART, POSTINGS, TURNOVER_MART
from ledgerhouse.sources.books import Books
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    account,
    assert_matches_sql_definition,
    assert_rows_equal,
    create_df,
    settings,
    write_input_tables,
)

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))
N_ACCOUNTS = 200
N_POSTINGS = N_ACCOUNTS * len(JANUARY.days)


@pytest.fixture
def books(spark, tmp_path):
    """Create books with one posting per day between each account and the next."""
    accounts = range(N_ACCOUNTS)
    postings = [
        (day, rk, (rk + 1) % N_ACCOUNTS, f"{rk}.005", day.day)
        for day in JANUARY.days
        for rk in accounts
    ]
    versions = [account(rk) for rk in accounts]
    snapshots = [(JANUARY.eve, rk, 1, rk) for rk in accounts]
    input_dir = write_input_tables(
        tmp_path / "bank",
        ft_posting_f=postings,
        md_account_d=versions,
        ft_balance_f=snapshots,
    )
    return Books.from_folder(spark, input_dir)


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Lower the target task size so that jobs treat the test data as a large input."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def count_rows_read(spark, action):
    """Run an action and return the number of rows its Spark jobs read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def test_turnover_scans_postings_once_for_sizing_and_once_for_aggregation(
    spark, books, warehouse
):
    assert (
        N_POSTINGS
        <= count_rows_read(
            spark, lambda: build_turnover(books, warehouse, JANUARY.days)
        )
        < 3 * N_POSTINGS
    )


def test_balances_scan_turnover_once_and_log_row_counts_without_rereading_output(
    spark, books, warehouse
):
    build_turnover(books, warehouse, JANUARY.days)
    n_turnover_rows = warehouse.table(TURNOVER_MART).read().count()
    assert (
        n_turnover_rows
        <= count_rows_read(
            spark, lambda: build_balances(books, warehouse, JANUARY.with_eve)
        )
        < 2 * n_turnover_rows
    )
    log_df = (
        warehouse.log.read()
        .filter("process_name LIKE '%BALANCE%'")
        .select("for_date", "rows_processed")
    )
    assert dict(log_df.collect()) == Counter(
        row.on_date for row in warehouse.table(BALANCE_MART).read().collect()
    )


def test_corrected_balances_scan_postings_twice_without_rereading_aggregates(
    spark, books, warehouse
):
    rows_read = count_rows_read(
        spark, lambda: build_corrected_balances(books, warehouse, JANUARY.with_eve)
    )
    assert N_POSTINGS <= rows_read < 2.5 * N_POSTINGS


def test_corrected_balances_match_sql_for_large_input_with_null_keys_and_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    tables = generate_edge_case_tables(seed=4)
    incomplete_rows = [
        (None, 1, 2, 3, 4),
        ("2018-01-09", None, 2, 3, 4),
        ("2018-01-09", 1, None, None, 4),
        (None,) * 5,
    ]
    tables["ft_posting_f"] = [*tables["ft_posting_f"], *incomplete_rows * 250]
    input_dir = write_input_tables(tmp_path / "awkward", **tables)
    assert_matches_sql_definition(
        account_balance_corrected(spark, input_dir).toArrow(),
        "account_balance_corrected",
        input_dir,
    )


def test_empty_books_have_no_corrected_balances(spark, tmp_path):
    assert account_balance_corrected(
        spark, write_input_tables(tmp_path / "empty")
    ).isEmpty()


def test_restatement_does_not_scan_full_account_history(spark, books, warehouse):
    build_corrected_balances(books, warehouse, FIRST_QUARTER.with_eve)
    late_df = create_df(spark, POSTINGS.columns, [(FIRST_QUARTER.last, 1, 2, 5, 5)])
    rows_read = count_rows_read(
        spark,
        lambda: restate_corrected_balances(books, warehouse, late_df, FIRST_QUARTER),
    )
    assert N_ACCOUNTS <= rows_read < 10 * N_ACCOUNTS
    assert_rows_equal(
        warehouse.table(RESTATED_BALANCES).read().select("account_rk"), [(1,), (2,)]
    )


@pytest.mark.parametrize("master_changed", [False, True])
def test_restatement_resumes_from_last_balance_before_gap(
    spark, tmp_path, warehouse, master_changed
):
    versions = [
        # Accounts 1-5: temporarily closed; overridden by a version with a null type; newly opened;
        # open-ended and duplicated; permanently closed.
        *(account(1, end="2018-01-10"), account(1, start="2018-01-31")),
        *(account(2), account(2, None, start="2018-01-16", end="2018-01-30")),
        account(3, start="2018-01-31"),
        *[account(4, end=None)] * 2,
        account(5, end="2018-01-20"),
    ]
    postings = [
        (day, None, rk, None, 1) for day in JANUARY.days[:-1] for rk in range(1, 6)
    ]
    input_dir = write_input_tables(
        tmp_path / "bank", ft_posting_f=postings, md_account_d=versions
    )
    build_corrected_balances(
        Books.from_folder(spark, input_dir), warehouse, JANUARY.with_eve
    )
    if master_changed:
        input_dir = write_input_tables(
            tmp_path / "changed",
            ft_posting_f=postings,
            md_account_d=[*map(account, range(1, 6))],
        )

    late_df = create_df(
        spark,
        POSTINGS.columns,
        [(JANUARY.last, None, rk, None, 50) for rk in (1, 2, 3, 4, 5, None)] * 2,
    )
    restate_corrected_balances(
        Books.from_folder(spark, input_dir), warehouse, late_df, JANUARY
    )
    assert_rows_equal(
        warehouse.table(RESTATED_BALANCES)
        .read()
        .select("account_rk", "old_balance", "new_balance"),
        [(1, 10, 110), (2, 15, 115), (3, 0, 100), (4, 30, 130)],
    )
