"""Tests that multi-step jobs can be interrupted at any point and safely rerun."""

from datetime import date
from functools import partial

import pytest

from ledgerhouse.marts.corrected_balances import (
    CORRECTED_BALANCE_MART,
    build_corrected_balances,
)
from ledgerhouse.marts.turnover import build_turnover, compute_standard_turnover
from ledgerhouse.periods import OPENING_DATE, Period
from ledgerhouse.plans.deliveries import report_deliveries
from ledgerhouse.plans.late_postings import (
    RESTATED_BALANCES,
    feed_postings,
    rebuild_affected_days,
    restate_corrected_balances,
)
from ledgerhouse.plans.period_close import PendingUnits, close_period, pending_units
from ledgerhouse.schemas import (
    BALANCE_MART,
    FORM_101,
    POSTINGS,
    POSTING_FEED,
    TURNOVER_MART,
    per_delivery,
)
from ledgerhouse.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import create_books, create_df, rows_of, write_input_tables

PERIOD = Period(date(2018, 1, 1), date(2018, 2, 2))
TABLES = generate_edge_case_tables(seed=3)


@pytest.fixture
def books(spark):
    return create_books(spark, **TABLES)


@pytest.fixture
def late(spark):
    messages_df = create_df(spark, POSTING_FEED.columns, TABLES["posting_feed"])
    return feed_postings(messages_df).filter(
        "oper_date BETWEEN '2018-01-20' AND '2018-02-02'"
    )


def test_period_close_recovers_from_failure_between_write_and_log(
    spark, books, warehouse, monkeypatch
):
    original_append = warehouse.log.append
    get_pending = partial(pending_units, books, warehouse, PERIOD, OPENING_DATE)

    def fail_on_second_step(entries):
        if entries[0].process_name == "P_FILL_ACCOUNT_BALANCE for 2018-01-21":
            raise ConnectionError("storage is gone")
        original_append(entries)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse.log, "append", fail_on_second_step)
        close_period(books, warehouse, PERIOD, days_per_step=20)
    assert get_pending() == PendingUnits([], PERIOD.days[20:], [date(2018, 2, 1)])

    close_period(books, warehouse, PERIOD)
    close_period(books, warehouse, PERIOD)
    baseline = Warehouse.temporary(spark)
    close_period(books, baseline, PERIOD)
    for mart in (TURNOVER_MART, BALANCE_MART, FORM_101):
        assert rows_of(warehouse.table(mart).read()) == rows_of(
            baseline.table(mart).read()
        )
    log_columns = ("process_name", "for_date", "status", "rows_processed")
    assert rows_of(warehouse.log.read().select(*log_columns)) == rows_of(
        baseline.log.read().select(*log_columns)
    )

    build_turnover(books, warehouse, [date(2018, 1, 30)])
    assert get_pending() == PendingUnits([], PERIOD.days[29:], [date(2018, 2, 1)])
    warehouse.truncate(BALANCE_MART)
    assert get_pending() == PendingUnits([], PERIOD.with_eve.days, [date(2018, 2, 1)])


def test_late_posting_rebuild_is_idempotent_and_rewrites_only_affected_days(
    books, late, warehouse
):
    mart = warehouse.table(TURNOVER_MART)
    build_turnover(books, warehouse, PERIOD.days)
    unaffected_files = set(mart.read(PERIOD.days[:19]).inputFiles())
    expected = rows_of(
        compute_standard_turnover(
            books.with_table(POSTINGS, books.postings.union(late)), PERIOD.days
        )
    )
    for _ in range(2):
        rebuild_affected_days(books, warehouse, late)
        assert rows_of(mart.read()) == expected
    assert set(mart.read(PERIOD.days[:19]).inputFiles()) == unaffected_files


def test_restatement_retried_after_failure_matches_full_rebuild(
    spark, books, late, warehouse, monkeypatch
):
    mart = warehouse.table(CORRECTED_BALANCE_MART)
    build_corrected_balances(books, warehouse, PERIOD.with_eve)
    original_rows = rows_of(mart.read())
    unaffected_files = set(mart.read(PERIOD.days[:19]).inputFiles())

    def fail_publish(_):
        raise ConnectionError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(mart, "publish", fail_publish)
        restate_corrected_balances(books, warehouse, late, PERIOD)
    restate_corrected_balances(books, warehouse, late, PERIOD)

    baseline = Warehouse.temporary(spark)
    build_corrected_balances(
        books.with_table(POSTINGS, books.postings.union(late)),
        baseline,
        PERIOD.with_eve,
    )
    rebuilt_rows = rows_of(baseline.table(CORRECTED_BALANCE_MART).read())
    assert rows_of(mart.read()) == rebuilt_rows
    assert (
        warehouse.table(RESTATED_BALANCES).read().count()
        == (rebuilt_rows - original_rows).total()
        > 0
    )
    assert set(mart.read(PERIOD.days[:19]).inputFiles()) == unaffected_files


def test_restatement_requires_previous_day_balances(books, late, warehouse):
    with pytest.raises(ValueError, match="not been built"):
        restate_corrected_balances(books, warehouse, late, PERIOD)


def test_reprocessing_subset_of_deliveries_leaves_reports_unchanged(
    tmp_path, warehouse
):
    reports = warehouse.table(per_delivery(FORM_101))
    report_deliveries(
        write_input_tables(tmp_path / "all", **TABLES), warehouse, date(2018, 2, 1)
    )
    original_rows = rows_of(reports.read())
    subset_lines = [line for line in TABLES["extract_lines"] if line[0] <= 3]
    report_deliveries(
        write_input_tables(tmp_path / "some", extract_lines=subset_lines),
        warehouse,
        date(2018, 2, 1),
    )
    assert {1, 3, 5} <= {row[0] for row in original_rows}
    assert rows_of(reports.read()) == original_rows
