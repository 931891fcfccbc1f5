"""Arithmetic checks and revision diffs for the trial balances submitted by offices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.exchange.report_import import REPORT_FILE_KEY, ValidatedReports
from ledgerhouse.functions.accounts import ASSET, LIABILITY
from ledgerhouse.functions.money import to_money, sum_money
from ledgerhouse.schemas import REPORT_FIGURES, REPORT_LABELS, REPORT_MEASURES
from ledgerhouse.sources.text_files import read_reports

# Balances are rounded every day and turnover is not, so a month's movement may be off by this much.
MOVEMENT_TOLERANCE = Decimal("0.05")


def find_control_violations(
    report: DataFrame, id_columns: list[str], tolerance: Decimal = MOVEMENT_TOLERANCE
) -> DataFrame:
    """Return `id_columns`, `rule` and `gap` for each control that a trial balance row violates.

    Each figure's total must equal its rouble plus foreign currency amounts, and the balance change must match the
    net turnover within `tolerance`.
    """
    net_turnover = f"""CASE characteristic WHEN '{ASSET}' THEN turn_deb_total - turn_cre_total
                                           WHEN '{LIABILITY}' THEN turn_cre_total - turn_deb_total END"""
    gap_exprs = {
        figure: f"{figure}_total - {figure}_rub - {figure}_val"
        for figure in REPORT_FIGURES
    }
    gap_exprs["movement"] = f"balance_out_total - balance_in_total - {net_turnover}"
    stack_args = ", ".join(
        f"'{rule}', {to_money(gap)}" for rule, gap in gap_exprs.items()
    )
    return (
        report.selectExpr(
            *dict.fromkeys([*id_columns, "characteristic"]),
            *(f"coalesce({name}, 0) AS {name}" for name in REPORT_MEASURES),
        )
        .selectExpr(
            *id_columns, f"stack({len(gap_exprs)}, {stack_args}) AS (rule, gap)"
        )
        .filter(f"abs(gap) > if(rule = 'movement', {tolerance}, 0)")
    )


def compare_revisions(reports: ValidatedReports) -> DataFrame:
    """Return the measures that differ between each accepted file and the previous accepted revision.

    Each file supplies the new values for its own comparison and the old values for the next. This lets a single
    aggregation match the two, including rows with null labels, without a self-join.
    """
    revision_window = "OVER (PARTITION BY report_id ORDER BY revision)"
    revision_pairs = (
        reports.accepted_files.selectExpr(
            *REPORT_FILE_KEY,
            f"lag(revision) {revision_window} AS earlier",
            f"lead(revision) {revision_window} AS later",
        )
        .selectExpr(
            *REPORT_FILE_KEY,
            "stack(2, earlier, revision, revision, later) AS (old_revision, new_revision)",
        )
        .filter("old_revision IS NOT NULL AND new_revision IS NOT NULL")
    )
    sums = [
        sum_money(f"if(revision = {side}_revision, {name}, NULL)", f"{side}_{name}")
        for name in REPORT_MEASURES
        for side in ("old", "new")
    ]
    stack_args = ", ".join(
        f"'{name}', old_{name}, new_{name}" for name in REPORT_MEASURES
    )
    return (
        reports.rows_of(revision_pairs)
        .groupBy("report_id", "new_revision", "old_revision", *REPORT_LABELS)
        .agg(*sums)
        .selectExpr(
            "report_id",
            "new_revision AS revision",
            "old_revision AS previous_revision",
            *REPORT_LABELS,
            f"stack({len(REPORT_MEASURES)}, {stack_args}) AS (measure, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def report_control_check(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Return the rows of accepted report files whose totals or balance movements don't reconcile."""
    reports = ValidatedReports.of(read_reports(spark, inbox_dir))
    return find_control_violations(
        reports.rows_of(reports.accepted_files), [*REPORT_FILE_KEY, "line_no"]
    )


def report_revision_diff(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Return the measures that changed between successive accepted revisions of each report."""
    return compare_revisions(ValidatedReports.of(read_reports(spark, inbox_dir)))
