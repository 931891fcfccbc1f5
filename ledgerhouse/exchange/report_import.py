"""Strict import of the trial balance files submitted by offices: a file with any invalid cell is rejected.

Each file is one revision of one report. All files are validated in a single scan, each against its own header.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.errors import ImportRefused
from ledgerhouse.functions import csv
from ledgerhouse.functions.cells import parse_strict
from ledgerhouse.operators.projection import with_computed_once
from ledgerhouse.operators.skew import regroupable
from ledgerhouse.schemas import FORM_101, TableSpec
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.text_files import read_reports
from ledgerhouse.sources.updates import replace_groups, upsert
from ledgerhouse.sources.warehouse import Warehouse

REPORT_FILE_KEY = ["report_id", "revision"]
_FILE_COLUMNS = dict.fromkeys(REPORT_FILE_KEY, "bigint")

IMPORTED_REPORTS = TableSpec(
    "dm",
    "imported_reports",
    {**_FILE_COLUMNS, "line_no": "bigint", **FORM_101.columns},
    bucket_column="report_id",
)
CURRENT_REPORTS = replace(IMPORTED_REPORTS, name="current_reports")
REJECTED_REPORTS = TableSpec(
    "logs",
    "refused_reports",
    {
        **_FILE_COLUMNS,
        "reason": "string",
        "first_line_no": "bigint",
        "column_name": "string",
        "bad_lines": "bigint",
    },
    key=tuple(REPORT_FILE_KEY),
)

_COLUMN_NAMES = f"array{tuple(FORM_101.columns)}"
# `fault` is null for a valid line; otherwise it is one of these codes or the 1-based index of the invalid column.
_CELL_COUNT_FAULT, _ENCODING_FAULT = 0, -1


def _parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed values, with `has_header` (its file has a valid header) and a `fault` code."""
    columns = FORM_101.columns
    position_exprs = (
        f"{csv.find_column_index(name, 'names')} AS {name}_at" for name in columns
    )
    # Materialize the layouts so Spark knows their size and, if they are small, broadcasts them to avoid a shuffle.
    layouts = materialize(
        with_computed_once(
            lines.filter("line_no = 1"), f"{csv.cells('line_text')} AS names"
        )
        .filter(f"size(array_intersect(names, {_COLUMN_NAMES})) = size(names)")
        .selectExpr(*REPORT_FILE_KEY, "size(names) AS width", *position_exprs)
    )
    split_lines = with_computed_once(
        lines.join(layouts, REPORT_FILE_KEY, "left"),
        f"if(line_no != 1 AND width IS NOT NULL, {csv.cells('line_text')}, NULL) AS cells",
    )
    invalid_cells = ", ".join(
        f"if({name} IS NULL AND {name}_cell IS NOT NULL, struct({name}_at AS position, {column_no} AS number), NULL)"
        for column_no, (name, data_type) in enumerate(columns.items(), start=1)
        if data_type != "string"
    )
    fault_expr = f"""CASE WHEN cells IS NULL THEN NULL
                     WHEN NOT is_valid_utf8(line_text) THEN {_ENCODING_FAULT}
                     WHEN line_text = '' OR size(cells) != width THEN {_CELL_COUNT_FAULT}
                     ELSE least({invalid_cells}).number END"""
    return (
        split_lines.selectExpr(
            "*",
            *(f"nullif(get(cells, {name}_at), '') AS {name}_cell" for name in columns),
        )
        .selectExpr(
            "*",
            *(
                f"{parse_strict(f'{name}_cell', data_type)} AS {name}"
                for name, data_type in columns.items()
            ),
        )
        .selectExpr(
            *IMPORTED_REPORTS.columns,
            "width IS NOT NULL AS has_header",
            f"{fault_expr} AS fault",
        )
    )


def _validate_files(parsed: DataFrame) -> DataFrame:
    """Return one row per file with the `REJECTED_REPORTS` columns. `reason` is null for an accepted file."""
    reason_expr = f"""CASE WHEN NOT has_header THEN 'header'
                      WHEN fault = {_ENCODING_FAULT} THEN 'encoding'
                      WHEN fault = {_CELL_COUNT_FAULT} THEN 'cell_count'
                      WHEN fault IS NOT NULL THEN 'value' END"""
    return (
        regroupable(parsed, "revision")
        .selectExpr("*", "if(fault IS NULL, NULL, line_no) AS bad_line_no")
        .groupBy(*REPORT_FILE_KEY, "has_header")
        .agg(
            expr("count(fault) AS bad_lines"),
            expr("min(bad_line_no) AS first_line_no"),
            expr("min_by(fault, bad_line_no) AS fault"),
        )
        .selectExpr(
            *REPORT_FILE_KEY,
            f"{reason_expr} AS reason",
            "if(has_header, first_line_no, 1) AS first_line_no",
            f"get({_COLUMN_NAMES}, fault - 1) AS column_name",
            "if(has_header, bad_lines, 1) AS bad_lines",
        )
    )


@dataclass(frozen=True)
class ValidatedReports:
    """Parsed report lines, materialized once, and the validation result for each file."""

    lines: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> ValidatedReports:
        parsed = materialize(_parse_report_lines(lines))
        return cls(parsed, materialize(_validate_files(parsed)))

    @property
    def accepted_files(self) -> DataFrame:
        return self.verdicts.filter("reason IS NULL").select(*REPORT_FILE_KEY)

    @property
    def refused_files(self) -> DataFrame:
        return self.verdicts.filter("reason IS NOT NULL")

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Return the typed data rows of the given accepted files, with any extra columns from `files`."""
        return (
            self.lines.filter("line_no != 1")
            .drop("has_header", "fault")
            .join(files, REPORT_FILE_KEY)
        )


def append_reports(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append accepted files to `dm/imported_reports`. Log rejected files to `logs/refused_reports` and return them."""
    reports = ValidatedReports.of(lines)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(IMPORTED_REPORTS).append(
            reports.rows_of(reports.accepted_files)
        ),
        lambda: upsert(warehouse.table(REJECTED_REPORTS), reports.refused_files),
    )
    return reports.refused_files


def reload_reports(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace each report in `dm/current_reports` with its highest accepted revision among the given files.

    Rejected files are not loaded, so an invalid edit never overwrites the last valid data. Returns the rejected files.
    """
    reports = ValidatedReports.of(lines)

    def replace_accepted() -> None:
        latest = materialize(
            reports.accepted_files.groupBy("report_id").agg(
                expr("max(revision) AS revision")
            )
        )
        replace_groups(
            warehouse.table(CURRENT_REPORTS),
            reports.rows_of(latest),
            latest.select("report_id"),
        )

    run_concurrently(
        warehouse.spark,
        replace_accepted,
        lambda: upsert(warehouse.table(REJECTED_REPORTS), reports.refused_files),
    )
    return reports.refused_files


def raise_on_rejection(rejected_files: DataFrame) -> None:
    """Raise `ImportRefused` if any file was rejected."""
    if count := rejected_files.count():
        raise ImportRefused(
            f"{count} file(s) were refused and any others taken; logs/{REJECTED_REPORTS.name} says why"
        )


def import_report_files(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Import all valid report files and return the resulting table."""
    warehouse = Warehouse.temporary(spark)
    append_reports(read_reports(spark, inbox_dir), warehouse)
    return warehouse.table(IMPORTED_REPORTS).read()


def reload_edited_reports(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Reload every report from its files and return the resulting table."""
    warehouse = Warehouse.temporary(spark)
    reload_reports(read_reports(spark, inbox_dir), warehouse)
    return warehouse.table(CURRENT_REPORTS).read()


def report_import_errors(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Return the reason, first error location and invalid line count for each rejected file."""
    return _validate_files(_parse_report_lines(read_reports(spark, inbox_dir))).filter(
        "reason IS NOT NULL"
    )
