"""Validation checks to run on the warehouse's Form 101 before it is filed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerhouse.functions.accounts import (
    ASSET,
    LEDGER_ACCOUNT,
    LIABILITY,
    balance_change,
)
from ledgerhouse.functions.money import to_money, sum_money
from ledgerhouse.marts.corrected_balances import compute_balance_intervals
from ledgerhouse.marts.trial_balance import (
    CORRECTED_FORM_101,
    build_corrected_form_101,
    build_marts_and_form_101,
    compute_corrected_form_101,
)
from ledgerhouse.marts.turnover import compute_corrected_turnover, get_legs_on
from ledgerhouse.operators.sizing import with_partition_sizing
from ledgerhouse.periods import (
    FIRST_QUARTER,
    FIRST_REPORT_DATE,
    OPENING_DATE,
    Period,
    build_date_predicate,
    sql_date,
)
from ledgerhouse.schemas import FORM_101, REPORT_FIGURES
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.warehouse import Warehouse


def compare_reports(standard: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the totals that differ between the reports, per month, ledger account and figure. Null counts as zero."""
    stack_args = ", ".join(
        f"'{figure}', coalesce({figure}_total, 0)" for figure in REPORT_FIGURES
    )
    return (
        standard.withColumn("is_standard", lit(True))
        .unionByName(corrected.withColumn("is_standard", lit(False)))
        .selectExpr(
            "*", f"stack({len(REPORT_FIGURES)}, {stack_args}) AS (figure, amount)"
        )
        .groupBy("from_date", "ledger_account", "figure")
        .agg(
            sum_money("if(is_standard, amount, 0)", "standard"),
            sum_money("if(is_standard, 0, amount)", "corrected"),
        )
        .selectExpr("*", f"{to_money('standard - corrected')} AS misstatement")
        .filter("misstatement != 0")
    )


def form_101_misstatement(
    spark: SparkSession,
    data_dir: str,
    report_date: date = FIRST_REPORT_DATE,
    opening_date: date = OPENING_DATE,
) -> DataFrame:
    """Return the difference between the standard and corrected Form 101 for each ledger account and figure."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    days = Period(opening_date, Period.reported_on(report_date).last).days
    # The concurrent builds share the session config, so partition sizing is set once for both.
    with with_partition_sizing(
        spark, get_legs_on(books, days).count() + 3 * books.accounts.count()
    ):
        run_concurrently(
            spark,
            lambda: build_marts_and_form_101(
                books, warehouse, report_date, opening_date
            ),
            lambda: build_corrected_form_101(
                books, warehouse, [report_date], opening_date=opening_date
            ),
        )
    return compare_reports(
        warehouse.table(FORM_101).read(), warehouse.table(CORRECTED_FORM_101).read()
    )


def _find_unposted_movements(books: Books, period: Period) -> DataFrame:
    line_expr = f"struct({LEDGER_ACCOUNT} AS ledger, char_type) AS line"
    account_window = "OVER (PARTITION BY account_rk ORDER BY on_date)"
    movements_expr = f"""stack(3,
        goes_on AND line != next_line, 'reclassified', next_day, line, next_line,
        NOT goes_on AND last_day < {sql_date(period.last)}, 'closed', last_day + 1, line, NULL,
        NOT goes_on AND next_day IS NOT NULL, 'reopened', next_day, NULL, next_line)"""
    changed_accounts = books.accounts.filter(
        f"{period.holds('data_actual_date')} OR {period.holds('data_actual_end_date + 1')}"
    )
    return (
        compute_balance_intervals(
            books, period, [line_expr], only=changed_accounts.select("account_rk")
        )
        .selectExpr(
            "*",
            f"lead(on_date) {account_window} AS next_day",
            f"lead(line) {account_window} AS next_line",
        )
        .selectExpr("*", "next_day <=> last_day + 1 AS goes_on")
        .selectExpr(
            "account_rk",
            "balance_out_rub",
            f"{movements_expr} AS (happens, event, on_date, source, target)",
        )
        .filter("happens AND balance_out_rub != 0")
        .selectExpr(
            "on_date",
            "account_rk",
            "event",
            "source.ledger AS from_ledger",
            "source.char_type AS from_type",
            "target.ledger AS to_ledger",
            "target.char_type AS to_type",
            "balance_out_rub AS amount_rub",
        )
    )


def unposted_balance_moves(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Find balances that enter or leave a Form 101 line without a posting, which can stop the line reconciling.

    An account 'closed' with a non-zero balance removes it from its line, and one 'reopened' after a gap restores it.
    An account 'reclassified' by a new version moves its balance from one ledger account or type to another.
    """
    return _find_unposted_movements(Books.from_folder(spark, data_dir), period)


def find_movement_discrepancies(
    report: DataFrame, books: Books, period: Period
) -> DataFrame:
    """Return the corrected Form 101 lines whose balance change and turnover do not reconcile within rounding error.

    The `gap` splits into the part `explained` by unposted balance movements and the remaining `residue`.
    Each account-day with turnover adds half a kopeck of possible rounding error to the line's `tolerance`.
    `is_error` flags a residue above that tolerance. Lines are keyed by month, ledger account and type,
    regardless of chapter.
    """
    line_key = ["from_date", "ledger_account", "characteristic"]
    month_expr = "trunc(on_date, 'month') AS from_date"
    opening, debit, credit, closing = (
        f"coalesce({figure}_total, 0)" for figure in REPORT_FIGURES
    )
    net_turnover = balance_change(f"{debit} - {credit}", f"characteristic = '{ASSET}'")
    gaps = report.selectExpr(
        *line_key, f"{closing} - {opening} - {net_turnover} AS gap"
    )
    unpivot_expr = (
        "stack(2, from_ledger, from_type, -amount_rub, to_ledger, to_type, amount_rub)"
    )
    movements = _find_unposted_movements(books, period).selectExpr(
        month_expr, f"{unpivot_expr} AS (ledger_account, characteristic, explained)"
    )
    labels = [f"{LEDGER_ACCOUNT} AS ledger_account", "char_type AS characteristic"]
    tolerances = compute_corrected_turnover(books, period.days, labels).selectExpr(
        month_expr, *line_key[1:], "0.005 AS tolerance"
    )
    return (
        gaps.unionByName(movements, allowMissingColumns=True)
        .unionByName(tolerances, allowMissingColumns=True)
        .filter(f"characteristic IN {ASSET, LIABILITY}")
        .filter(
            build_date_predicate(
                "from_date", [report_month.first for report_month in period.months]
            )
        )
        .groupBy(*line_key)
        .agg(
            *(
                sum_money(f"coalesce({name}, 0)", name)
                for name in ("gap", "explained", "tolerance")
            )
        )
        .selectExpr(
            *line_key,
            "gap",
            "explained",
            f"{to_money('gap - explained')} AS residue",
            "tolerance",
        )
        .selectExpr("*", "abs(residue) > tolerance AS is_error")
        .filter("is_error OR abs(gap) > tolerance")
    )


def form_101_control_check(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Return the corrected Form 101 lines that do not reconcile, with the gap, its explained part and the residue."""
    books = Books.from_folder(spark, data_dir)
    return find_movement_discrepancies(
        compute_corrected_form_101(books, period.months, period.eve), books, period
    )
