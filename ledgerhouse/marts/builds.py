"""Shared publish step for mart builds: overwrite the requested daily partitions and log one entry for each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from ledgerhouse.schemas import TableSpec
from ledgerhouse.sources.run_log import OK, TURNOVER_BUILD, LogEntry, utc_now
from ledgerhouse.sources.warehouse import Warehouse


def format_process_name(process: str, for_date: date) -> str:
    """Return a build's name in the run log. The name includes the date, except for the turnover build."""
    return process if process == TURNOVER_BUILD else f"{process} for {for_date}"


def publish_days(
    warehouse: Warehouse,
    mart: TableSpec,
    rows: DataFrame,
    days: Sequence[date],
    process: str,
    started: datetime,
    log_dates: Mapping[date, date] | None = None,
    *,
    built_from: Mapping[date, str] | None = None,
    arranged: bool = False,
) -> None:
    """Overwrite the partitions for `days` with `rows`, then log each partition's row count.

    `log_dates` optionally maps each day to the date it is logged under. `built_from` and
    `arranged` are passed through to `Table.replace_days`.
    """
    table = warehouse.table(mart)
    table.replace_days(rows, days, built_from, arranged)
    row_counts = table.count_by_day(days)
    ended = utc_now()
    entries = []
    for day in days:
        for_date = log_dates[day] if log_dates else day
        entries.append(
            LogEntry(
                format_process_name(process, for_date),
                started,
                ended,
                OK,
                row_counts[day],
                None,
                for_date,
            )
        )
    warehouse.log.append(entries)
