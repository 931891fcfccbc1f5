"""Consolidate the report files submitted by offices into the bank-wide monthly trial balance.

Files are validated as in the strict import, and only rows that cover exactly one calendar month are included. An
office's *latest report* for a month is that month's rows from the highest-numbered accepted filing that has any.
Latest reports are stored with their filing number, so files can be ingested in any order and over any number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from ledgerhouse.exchange.report_import import (
    REJECTED_REPORTS,
    REPORT_FILE_KEY,
    ValidatedReports,
)
from ledgerhouse.marts.builds import publish_days
from ledgerhouse.operators.skew import regroupable, prepare_skew_join_lookup
from ledgerhouse.periods import to_sql_date_array
from ledgerhouse.schemas import (
    FORM_101,
    REPORT_LABELS,
    REPORT_MEASURES,
    WIDE_MONEY,
    TableSpec,
)
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.books import collect_distinct_days
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.text_files import OFFICE_LINES, read_reports
from ledgerhouse.sources.updates import replace_groups, upsert
from ledgerhouse.sources.warehouse import Warehouse

CONSOLIDATION_PROCESS = "CONSOLIDATE_F101"

_FILING_KEY = ["office_id", "filing_no"]
_OFFICE_MONTH_KEY = ["office_id", "from_date"]
_REPORT_LINE_KEY = ["chapter", "ledger_account", "characteristic"]
_FILING_COLUMN_MAP = dict(zip(REPORT_FILE_KEY, _FILING_KEY))
_ROW_COLUMNS = {
    **dict.fromkeys([*_FILING_KEY, "line_no"], "bigint"),
    **FORM_101.columns,
}
_IS_ONE_MONTH = "(day(from_date) = 1 AND to_date = last_day(from_date)) IS TRUE"

LATEST_OFFICE_REPORTS = TableSpec(
    "dm", "standing_reports", _ROW_COLUMNS, day_column="from_date"
)
CONSOLIDATED_REPORT = TableSpec(
    "dm",
    "dm_f101_consolidated_f",
    {
        **REPORT_LABELS,
        **dict.fromkeys(REPORT_MEASURES, WIDE_MONEY),
        "offices": "bigint",
    },
    key=("from_date", *_REPORT_LINE_KEY),
    day_column="from_date",
)
# One row per processed file. `reason` is null if the file was accepted.
FILINGS = TableSpec(
    "logs",
    "office_filings",
    {
        _FILING_COLUMN_MAP.get(name, name): data_type
        for name, data_type in REJECTED_REPORTS.columns.items()
    },
    key=tuple(_FILING_KEY),
)
MISDATED_ROWS = TableSpec("logs", "misdated_report_rows", _ROW_COLUMNS)
MISSING_REPORTS = TableSpec(
    "logs", "missing_office_reports", {"from_date": "date", "office_id": "bigint"}
)


def _validate_filings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the validation result for each file and the typed rows of the accepted files."""
    reports = ValidatedReports.of(
        lines.withColumnsRenamed(dict(zip(_FILING_KEY, REPORT_FILE_KEY)))
    )
    rows = reports.rows_of(reports.accepted_files).withColumnsRenamed(
        _FILING_COLUMN_MAP
    )
    return reports.verdicts.withColumnsRenamed(_FILING_COLUMN_MAP), regroupable(
        rows, "office_id"
    )


def _filter_latest_filings(
    rows: DataFrame, existing_rows: DataFrame | None = None
) -> DataFrame:
    """Filter full-month `rows` to the highest filing number per office and month across `rows` and `existing_rows`."""
    filings = rows if existing_rows is None else rows.unionByName(existing_rows)
    latest_keys = filings.groupBy(*_OFFICE_MONTH_KEY).agg(
        F.max("filing_no").alias("filing_no")
    )
    return materialize(
        rows.join(
            prepare_skew_join_lookup(latest_keys), latest_keys.columns, "left_semi"
        )
    )


def _aggregate_offices(reports: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in REPORT_MEASURES)
    return reports.groupBy(*REPORT_LABELS).agg(
        *sums, count_distinct("office_id").alias("offices")
    )


def consolidate(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ingest office files, rebuild the consolidated report for the months they cover, and return the rejected files.

    Writes validation results to `logs/office_filings` and rows with an invalid period to `logs/misdated_report_rows`.
    For each month, `logs/missing_office_reports` lists offices that have ever filed but have no accepted report for it.
    """
    reports_table = warehouse.table(LATEST_OFFICE_REPORTS)
    filings_table = warehouse.table(FILINGS)
    with warehouse.log.watching(CONSOLIDATION_PROCESS) as started:
        file_results, rows = _validate_filings(lines)
        monthly_rows = rows.filter(_IS_ONE_MONTH)
        misdated_rows = rows.filter(f"NOT {_IS_ONE_MONTH}")

        def rebuild_months() -> None:
            months = collect_distinct_days(monthly_rows, "from_date")
            latest_rows = _filter_latest_filings(
                monthly_rows, reports_table.read(months)
            )
            replace_groups(
                reports_table,
                latest_rows,
                latest_rows.select(*_OFFICE_MONTH_KEY).distinct(),
            )
            totals = _aggregate_offices(reports_table.read(months))
            publish_days(
                warehouse,
                CONSOLIDATED_REPORT,
                totals,
                months,
                CONSOLIDATION_PROCESS,
                started,
            )

        run_concurrently(
            warehouse.spark,
            rebuild_months,
            lambda: upsert(filings_table, file_results),
            lambda: replace_groups(
                warehouse.table(MISDATED_ROWS),
                misdated_rows,
                file_results.select(*_FILING_KEY),
            ),
        )
        offices = filings_table.read().select("office_id").distinct()
        expected = offices.selectExpr(
            "office_id",
            f"explode({to_sql_date_array(reports_table.days())}) AS from_date",
        )
        missing = expected.join(
            reports_table.read().select(*_OFFICE_MONTH_KEY).distinct(),
            _OFFICE_MONTH_KEY,
            "left_anti",
        )
        warehouse.table(MISSING_REPORTS).replace_all(missing)
    return file_results.filter("reason IS NOT NULL")


def find_continuity_gaps(reports: DataFrame) -> DataFrame:
    """Find opening balances that differ from the prior month's closing balances, and reports after a missing month.

    Each row supplies the opening balance for its own month and the previous closing balance for the next. This lets
    a single aggregation match the two, including rows with null labels, without a self-join.
    """
    follows_expr = "add_months(lag(from_date) OVER (PARTITION BY office_id ORDER BY from_date), 1) = from_date AS follows"
    months = reports.select(*_OFFICE_MONTH_KEY).distinct().selectExpr("*", follows_expr)
    stack_args = ", ".join(
        f"from_date, '{rule}', NULL, balance_in_{rule}, to_date + 1, '{rule}', balance_out_{rule}, NULL"
        for rule in ("rub", "val", "total")
    )
    amount_columns = ("previous_closing", "opening", "gap")
    balance_gaps = (
        reports.selectExpr(
            "office_id",
            *_REPORT_LINE_KEY,
            f"stack(6, {stack_args}) AS (from_date, rule, previous_closing, opening)",
        )
        .groupBy(*_OFFICE_MONTH_KEY, *_REPORT_LINE_KEY, "rule")
        .agg(
            F.sum("previous_closing").alias("previous_closing"),
            F.sum("opening").alias("opening"),
        )
        .selectExpr("*", "coalesce(opening, 0) - coalesce(previous_closing, 0) AS gap")
        .filter("gap != 0")
        .join(months.filter("follows"), _OFFICE_MONTH_KEY, "left_semi")
        .withColumns({name: col(name).cast(WIDE_MONEY) for name in amount_columns})
    )
    missing_previous = months.filter("NOT follows").selectExpr(
        *_OFFICE_MONTH_KEY, "'no_previous_report' AS rule"
    )
    return balance_gaps.unionByName(missing_previous, allowMissingColumns=True)


def consolidate_office_reports(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Aggregate the latest office reports into bank-wide monthly trial balances and return the resulting table."""
    warehouse = Warehouse.temporary(spark)
    consolidate(read_reports(spark, inbox_dir, OFFICE_LINES), warehouse)
    return warehouse.table(CONSOLIDATED_REPORT).read()


def report_continuity_check(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Return the office report lines whose opening balance differs from the prior month's closing balance."""
    _, rows = _validate_filings(read_reports(spark, inbox_dir, OFFICE_LINES))
    return find_continuity_gaps(_filter_latest_filings(rows.filter(_IS_ONE_MONTH)))
