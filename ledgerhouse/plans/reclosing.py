"""Apply a series of changes to one warehouse, rerunning the month's close after each to rebuild stale data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.ingest.loading import load_table
from ledgerhouse.ingest.merging import merge_deliveries
from ledgerhouse.periods import FIRST_REPORT_DATE, Period
from ledgerhouse.plans.period_close import close_period
from ledgerhouse.schemas import ACCOUNTS, CHART, FORM_101, POSTINGS, RATES, SNAPSHOTS
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.books import Books, Conventions
from ledgerhouse.sources.text_files import read_landing
from ledgerhouse.sources.warehouse import Warehouse


def store_books(books: Books, warehouse: Warehouse) -> None:
    """Overwrite the detail tables that feed Form 101 with the contents of `books`."""
    writes = []
    for spec in (SNAPSHOTS, POSTINGS, ACCOUNTS, RATES, CHART):
        rows = books.table(spec).selectExpr(
            "*", *(f"NULL AS {name}" for name in spec.unloaded)
        )
        writes.append(partial(warehouse.table(spec).replace_all, rows))
    run_concurrently(warehouse.spark, *writes)


def reclose_after_changes(
    spark: SparkSession,
    data_dir: str,
    report_date: date = FIRST_REPORT_DATE,
    rouble_codes: tuple[str, ...] = Conventions.rouble_codes,
    default_rate: Decimal = Conventions.default_rate,
) -> DataFrame:
    """Return Form 101 after each stage: initial load, delivery merge, postings truncation and postings reload.

    Opening balances come from the snapshot dated the day before the reporting month.
    """
    warehouse = Warehouse.temporary(spark)
    lines = read_landing(spark, data_dir)
    month = Period.reported_on(report_date)
    conventions = Conventions(rouble_codes, default_rate)
    changes = {
        "initial": lambda: store_books(Books.from_folder(spark, data_dir), warehouse),
        "merged": lambda: merge_deliveries(lines, warehouse),
        "truncated": lambda: warehouse.truncate(POSTINGS),
        "reloaded": lambda: load_table(lines, warehouse, POSTINGS, skip_failed=True),
    }
    reports = []
    for stage, apply_change in changes.items():
        apply_change()
        close_period(
            Books.from_warehouse(warehouse).under(conventions),
            warehouse,
            month,
            opening_date=month.eve,
        )
        reports.append(
            warehouse.table(FORM_101).read().selectExpr(f"'{stage}' AS stage", "*")
        )
    return reduce(DataFrame.union, reports)
