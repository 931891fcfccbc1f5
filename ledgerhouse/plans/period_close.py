"""Period close: run all daily and monthly mart builds in dependency order, resuming from the run log.

A *unit* is one day of turnover, one day of balances or one monthly report. It is logged only after its rows
are published, and publishing overwrites existing rows, so an interrupted unit is simply rebuilt. Units whose
inputs have changed are also rebuilt.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.errors import StaleInputsError
from ledgerhouse.marts.balances import build_balances
from ledgerhouse.marts.lineage import (
    fingerprint_balance_inputs,
    find_stale_days,
    fingerprint_report_inputs,
    fingerprint_turnover_inputs,
)
from ledgerhouse.marts.trial_balance import build_form_101
from ledgerhouse.marts.turnover import build_turnover
from ledgerhouse.periods import FIRST_QUARTER, ONE_DAY, OPENING_DATE, Period
from ledgerhouse.schemas import BALANCE_MART, FORM_101, TURNOVER_MART, TableSpec
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.run_log import BALANCE_BUILD, OK, REPORT_BUILD, TURNOVER_BUILD
from ledgerhouse.sources.warehouse import Warehouse

# Batch size in days. An interruption loses at most one batch of work.
DAYS_PER_STEP = 92


@dataclass(frozen=True)
class PendingUnits:
    turnover_days: list[date]
    balance_days: list[date]
    report_dates: list[date]


def get_completed_units(warehouse: Warehouse) -> DataFrame:
    """Return the latest successful build of each unit, with its timestamps and row count."""
    return (
        warehouse.log.read()
        .withColumn("process_name", expr("substring_index(process_name, ' for ', 1)"))
        .filter(
            f"status = '{OK}' AND process_name IN {TURNOVER_BUILD, BALANCE_BUILD, REPORT_BUILD}"
        )
        .filter("delivery_id IS NULL")
        .groupBy("process_name", "for_date", "status")
        .agg(
            expr(
                "max(struct(end_time, start_time, rows_processed AS rows_written)) AS latest"
            )
        )
        .select("process_name", "for_date", "status", "latest.*")
    )


def pending_units(
    books: Books, warehouse: Warehouse, period: Period, opening_date: date
) -> PendingUnits:
    """Return the period's units that are missing, are stale, or were interrupted before being logged."""
    completed = get_completed_units(warehouse).filter(
        Period(period.eve, period.last + ONE_DAY).holds("for_date")
    )
    logged_at = {
        (unit.process_name, unit.for_date): unit.end_time
        for unit in completed.collect()
    }

    def find_pending(
        mart: TableSpec,
        process: str,
        fingerprints: Mapping[date, str],
        log_dates: Mapping[date, date],
    ) -> set[date]:
        table = warehouse.table(mart)
        stale_days = set(find_stale_days(table, fingerprints))
        partitions = table.manifest().partitions

        def is_logged(day: date) -> bool:
            written_at = datetime(1970, 1, 1) + timedelta(
                microseconds=partitions[str(day)].changed
            )
            return (
                logged_at.get((process, log_dates.get(day, day)), datetime.min)
                >= written_at
            )

        return {day for day in fingerprints if day in stale_days or not is_logged(day)}

    balance_fingerprints = fingerprint_balance_inputs(
        books, warehouse, opening_date, period.last
    )
    days = period.with_eve.days if period.eve == opening_date else period.days
    months = [
        month
        for month in Period(opening_date + ONE_DAY, period.last).months
        if month.last >= period.first
    ]
    report_dates = {month.first: month.last + ONE_DAY for month in months}

    pending_turnover = find_pending(
        TURNOVER_MART,
        TURNOVER_BUILD,
        fingerprint_turnover_inputs(books, period.days),
        {},
    )
    pending_balances = find_pending(
        BALANCE_MART,
        BALANCE_BUILD,
        {day: balance_fingerprints[day] for day in days},
        {},
    )
    pending_reports = find_pending(
        FORM_101,
        REPORT_BUILD,
        fingerprint_report_inputs(books, months, balance_fingerprints),
        report_dates,
    )
    rebuild_from = min(pending_turnover | pending_balances, default=date.max)
    return PendingUnits(
        turnover_days=sorted(pending_turnover),
        balance_days=[day for day in days if day >= rebuild_from],
        report_dates=[
            report_dates[month.first]
            for month in months
            if month.first in pending_reports or month.last >= rebuild_from
        ],
    )


def close_period(
    books: Books,
    warehouse: Warehouse,
    period: Period,
    *,
    opening_date: date = OPENING_DATE,
    strict: bool = False,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Close a period by building its daily turnover and balances, and the report for each month ending in it.

    Up-to-date partitions are skipped. Previously closed days, whether before or after the period, are rebuilt if
    their inputs have changed, so no stale data remains. Raises `StaleInputsError` before writing anything if a day
    between the opening date and the period has never been closed.
    """
    if period.first <= opening_date:
        raise ValueError(
            f"the first day to close must come after the opening date {opening_date}"
        )
    closed_days = warehouse.table(BALANCE_MART).days()
    full_period = Period(opening_date + ONE_DAY, max({period.last, *closed_days}))
    if missing_days := [
        day for day in full_period.days if day < period.first and day not in closed_days
    ]:
        raise StaleInputsError(
            f"cannot close from {period.first}: {missing_days[0]} has not been closed"
        )
    for batch_start in full_period.days[::days_per_step]:
        batch = Period(
            batch_start,
            min(batch_start + (days_per_step - 1) * ONE_DAY, full_period.last),
        )
        pending = pending_units(books, warehouse, batch, opening_date)
        if pending.turnover_days:
            build_turnover(books, warehouse, pending.turnover_days)
        if pending.balance_days:
            balance_period = Period(pending.balance_days[0], batch.last)
            build_balances(
                books,
                warehouse,
                balance_period,
                opening_date=opening_date,
                strict=strict,
            )
        if pending.report_dates:
            build_form_101(
                books, warehouse, pending.report_dates, opening_date=opening_date
            )


def quarter_close(
    spark: SparkSession,
    data_dir: str,
    period: Period = FIRST_QUARTER,
    stop_after: date = date(2018, 2, 14),
) -> DataFrame:
    """Close a quarter in two runs, the second resuming where the first stopped, and return the audit trail."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    close_period(
        books, warehouse, Period(period.first, stop_after), opening_date=period.eve
    )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    close_period(books, reopened_warehouse, period, opening_date=period.eve)
    return get_completed_units(reopened_warehouse).select(
        "process_name", "for_date", "status", "rows_written"
    )
