"""Form 101, the monthly trial balance: opening balance, turnover and closing balance per ledger account.

The report distinguishes null from zero. A figure is null if no row contributes an amount. Its `_rub` (rouble) or
`_val` (foreign currency) component is zero if only accounts in the other currency category contribute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, trunc

from ledgerhouse.functions.accounts import LEDGER_ACCOUNT, chart_number
from ledgerhouse.functions.money import sum_money
from ledgerhouse.marts.balances import build_balances
from ledgerhouse.marts.builds import format_process_name, publish_days
from ledgerhouse.marts.corrected_balances import (
    CORRECTED_BALANCE_MART,
    read_prior_balances,
    compute_closing_intervals,
)
from ledgerhouse.marts.lineage import (
    fingerprint_balance_inputs,
    fingerprint_report_inputs,
    require_current,
    fingerprint_turnover_inputs,
)
from ledgerhouse.marts.turnover import build_turnover
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    CHART_VERSION_COLUMNS,
    join_effective_version,
)
from ledgerhouse.periods import (
    FIRST_QUARTER,
    FIRST_REPORT_DATE,
    ONE_DAY,
    OPENING_DATE,
    Period,
    build_date_predicate,
    to_sql_date_array,
)
from ledgerhouse.schemas import (
    BALANCE_MART,
    FORM_101,
    REPORT_FIGURES,
    REPORT_MEASURES,
    TURNOVER_MART,
    TableSpec,
)
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.run_log import REPORT_BUILD
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.warehouse import Warehouse

CORRECTED_FORM_101 = replace(
    FORM_101,
    name="dm_f101_corrected_f",
    key=("from_date", "ledger_account", "chapter", "characteristic"),
)
CORRECTED_REPORT_BUILD = "FILL_CORRECTED_F101"
NON_NUMERIC_ACCOUNTS = TableSpec(
    "logs",
    "non_numeric_accounts",
    {"account_rk": "bigint", "data_actual_date": "date", "account_number": "string"},
)

_ROUBLE_AMOUNT_COLUMNS = ("balance_out_rub", "debet_amount_rub", "credit_amount_rub")


def _build_account_label_exprs(books: Books) -> list[str]:
    is_rouble = books.conventions.is_rouble
    return [
        f"{LEDGER_ACCOUNT} AS ledger_account",
        "char_type AS characteristic",
        f"{is_rouble} AS is_rub",
    ]


def balance_days(months: Sequence[Period]) -> list[date]:
    """Return the distinct opening and closing balance dates for `months`, in ascending order."""
    return sorted({day for month in months for day in (month.eve, month.last)})


def _unpivot_figures(amounts: DataFrame, months: Sequence[Period]) -> DataFrame:
    """Unpivot each balance or turnover row, as flagged by `is_balance`, into two `from_date`, `figure`, `amount` rows.

    A month-end balance is the closing figure of its month and the opening figure of the next.
    """
    month_start = "trunc(on_date, 'month')"
    stack_expr = f"""stack(4, is_balance, on_date + 1, 'balance_in', balance_out_rub,
                           is_balance, {month_start}, 'balance_out', balance_out_rub,
                           NOT is_balance, {month_start}, 'turn_deb', debet_amount_rub,
                           NOT is_balance, {month_start}, 'turn_cre', credit_amount_rub)"""
    in_report_months = build_date_predicate(
        "from_date", [month.first for month in months]
    )
    unpivoted = amounts.selectExpr(
        "*", f"{stack_expr} AS (applies, from_date, figure, amount)"
    )
    return unpivoted.filter(f"applies AND {in_report_months}")


def _sum_by_label(figures: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate the twelve report measures by month, ledger account, chapter and characteristic."""
    amount_exprs = {
        "rub": "if(is_rub, amount, 0)",
        "val": "if(is_rub, 0, amount)",
        "total": "amount",
    }
    measures = [
        sum_money(f"if(figure = '{figure}', {amount_expr}, NULL)", f"{figure}_{suffix}")
        for figure in REPORT_FIGURES
        for suffix, amount_expr in amount_exprs.items()
    ]
    return figures.groupBy(
        *scope, "from_date", "ledger_account", "chapter", "characteristic"
    ).agg(*measures)


def _select_report_columns(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return rows.selectExpr("*", "last_day(from_date) AS to_date").selectExpr(
        *scope, *FORM_101.columns
    )


def compute_standard_form_101(
    books: Books, months: Sequence[Period], balances: DataFrame, turnover: DataFrame
) -> DataFrame:
    """Compute Form 101 from the standard marts using the bank's legacy filing rules.

    Validity dates are ignored, so amounts are counted again for every version of an account or its ledger account.
    Opening, turnover and closing groups are matched on ledger account alone, producing their Cartesian product.
    Ledger accounts that lack an opening or a closing balance are excluded.
    """
    scope = list(books.scope)
    account_keys = [*scope, "account_rk"]
    chapters = books.chart.selectExpr(
        *scope, "ledger_account AS chart_number", "chapter"
    )
    chart_number_expr = f"{chart_number(LEDGER_ACCOUNT)} AS chart_number"
    versions = books.accounts.selectExpr(
        *account_keys, *_build_account_label_exprs(books), chart_number_expr
    )
    labels = versions.join(chapters, [*scope, "chart_number"], "left")
    month_end_balances = balances.filter(
        build_date_predicate("on_date", balance_days(months))
    ).withColumn("is_balance", lit(True))
    monthly_turnover = turnover.withColumns(
        {"on_date": trunc("on_date", "month"), "is_balance": lit(False)}
    )
    amounts = (
        month_end_balances.unionByName(monthly_turnover, allowMissingColumns=True)
        .groupBy(*account_keys, "on_date", "is_balance")
        .agg(*map(sum_money, _ROUBLE_AMOUNT_COLUMNS))
        .join(labels, account_keys)
    )
    groups = _sum_by_label(_unpivot_figures(amounts, months), scope)

    def build_collect_expr(*figures: str, extra_columns: Sequence[str] = ()) -> str:
        columns = [
            *extra_columns,
            *(measure for measure in REPORT_MEASURES if measure.startswith(figures)),
        ]
        has_rows = f"coalesce({figures[0]}_rub, {figures[0]}_val) IS NOT NULL"
        return f"collect_list(struct({', '.join(columns)})) FILTER (WHERE {has_rows})"

    # The collected arrays stay small: a ledger account has one group per chapter and type, both single letters.
    combined = (
        groups.groupBy(*scope, "from_date", "ledger_account")
        .agg(
            expr(
                f"{build_collect_expr('balance_in', extra_columns=['chapter', 'characteristic'])} AS openings"
            ),
            expr(f"{build_collect_expr('turn_deb', 'turn_cre')} AS turnovers"),
            expr(f"{build_collect_expr('balance_out')} AS closings"),
        )
        .selectExpr(
            "*", "inline(openings)", "inline(closings)", "inline_outer(turnovers)"
        )
    )
    return _select_report_columns(combined, scope)


def _build_labelled_intervals(
    books: Books, months: Sequence[Period], opening_date: date, mart: Table | None
) -> DataFrame:
    period = Period(min(month.first for month in months), balance_days(months)[-1])
    labels = _build_account_label_exprs(books)
    if (
        mart is None
        or (prior_balances := read_prior_balances(books, mart, period, opening_date))
        is None
    ):
        return compute_closing_intervals(
            books, Period(opening_date + ONE_DAY, period.last), labels
        )
    opening_balances = join_effective_version(
        mart.read([period.eve]),
        books.accounts,
        ACCOUNT_VERSION_COLUMNS,
        labels,
        days=[period.eve],
    )
    intervals = compute_closing_intervals(
        books, period, labels, last_balances=prior_balances
    )
    return intervals.unionByName(
        opening_balances.selectExpr("*", "on_date AS last_day", "true AS is_open"),
        allowMissingColumns=True,
    )


def compute_corrected_form_101(
    books: Books,
    months: Sequence[Period],
    opening_date: date,
    mart: Table | None = None,
) -> DataFrame:
    """Compute Form 101 from corrected turnover and balances for months after the opening date.

    Each amount is counted once, using the versions effective on its date, and no label group is dropped. If the
    corrected balance `mart` is current up to the start of `months`, only postings in that period are read.
    Otherwise, all postings since the opening date are read.
    """
    # Compute both in a single pass: each interval contributes its turnover, plus a balance per month end it covers.
    month_ends_with_null = (
        f"array_append({to_sql_date_array(balance_days(months))}, CAST(NULL AS date))"
    )
    has_turnover = "coalesce(debet_amount_rub, credit_amount_rub) IS NOT NULL"
    amounts = (
        _build_labelled_intervals(books, months, opening_date, mart)
        .selectExpr("*", f"explode({month_ends_with_null}) AS month_end")
        .filter(
            f"if(month_end IS NULL, {has_turnover}, is_open AND month_end BETWEEN on_date AND last_day)"
        )
        .groupBy(
            "ledger_account",
            "characteristic",
            "is_rub",
            expr("coalesce(month_end, on_date) AS on_date"),
            expr("month_end IS NOT NULL AS is_balance"),
        )
        .agg(*map(sum_money, _ROUBLE_AMOUNT_COLUMNS))
    )
    chart_number_expr = chart_number("ledger_account")
    labelled = join_effective_version(
        amounts,
        books.chart,
        CHART_VERSION_COLUMNS,
        ["chapter"],
        entity=chart_number_expr,
        how="left",
    )
    return _select_report_columns(_sum_by_label(_unpivot_figures(labelled, months)))


def non_numeric_accounts(accounts: DataFrame) -> DataFrame:
    """Return account versions whose number has a non-numeric prefix. These have no chapter in the report."""
    return accounts.filter(f"{chart_number(LEDGER_ACCOUNT)} IS NULL")


def _get_report_dates(months: Sequence[Period]) -> dict[date, date]:
    return {month.first: month.last + ONE_DAY for month in months}


def build_form_101(
    books: Books,
    warehouse: Warehouse,
    report_dates: Sequence[date],
    *,
    opening_date: date = OPENING_DATE,
) -> None:
    """Rebuild the standard report for the month before each report date, from the stored marts.

    Raises `StaleInputsError` before writing anything if a required day is missing or stale in either mart.
    """
    months = [Period.reported_on(report_date) for report_date in report_dates]
    report_date_by_month = _get_report_dates(months)
    month_ends = balance_days(months)
    days = [day for month in months for day in month.days]
    if month_ends[0] < opening_date:
        raise ValueError(
            f"there are no balances before the opening date {opening_date}"
        )
    balances = warehouse.table(BALANCE_MART)
    turnover = warehouse.table(TURNOVER_MART)
    with warehouse.log.watching(
        format_process_name(REPORT_BUILD, report_dates[0])
    ) as start_time:
        balance_fingerprints = fingerprint_balance_inputs(
            books, warehouse, opening_date, month_ends[-1]
        )
        require_current(turnover, fingerprint_turnover_inputs(books, days))
        require_current(
            balances, {day: balance_fingerprints[day] for day in month_ends}
        )
        report = compute_standard_form_101(
            books, months, balances.read(month_ends), turnover.read(days)
        )
        input_fingerprints = fingerprint_report_inputs(
            books, months, balance_fingerprints
        )
        run_concurrently(
            warehouse.spark,
            lambda: publish_days(
                warehouse,
                FORM_101,
                report,
                [*report_date_by_month],
                REPORT_BUILD,
                start_time,
                report_date_by_month,
                built_from=input_fingerprints,
            ),
            lambda: warehouse.table(NON_NUMERIC_ACCOUNTS).replace_all(
                non_numeric_accounts(books.accounts)
            ),
        )


def build_corrected_form_101(
    books: Books,
    warehouse: Warehouse,
    report_dates: Sequence[date],
    *,
    opening_date: date = OPENING_DATE,
) -> None:
    """Rebuild the corrected report for the month before each report date."""
    months = [Period.reported_on(report_date) for report_date in report_dates]
    report_date_by_month = _get_report_dates(months)
    with warehouse.log.watching(CORRECTED_REPORT_BUILD) as start_time:
        report = compute_corrected_form_101(
            books, months, opening_date, warehouse.table(CORRECTED_BALANCE_MART)
        )
        publish_days(
            warehouse,
            CORRECTED_FORM_101,
            report,
            list(report_date_by_month),
            CORRECTED_REPORT_BUILD,
            start_time,
            report_date_by_month,
        )


def build_marts_and_form_101(
    books: Books,
    warehouse: Warehouse,
    report_date: date,
    opening_date: date = OPENING_DATE,
) -> None:
    """Build both daily marts from the opening date to the end of the reporting month, then build the report."""
    period = Period(opening_date + ONE_DAY, Period.reported_on(report_date).last)
    build_turnover(books, warehouse, period.days)
    build_balances(books, warehouse, period.with_eve, opening_date=opening_date)
    build_form_101(books, warehouse, [report_date], opening_date=opening_date)


def form_101(
    spark: SparkSession,
    data_dir: str,
    report_date: date = FIRST_REPORT_DATE,
    opening_date: date = OPENING_DATE,
) -> DataFrame:
    """Build the marts and the standard Form 101 for the month before `report_date`, and return the stored report."""
    warehouse = Warehouse.temporary(spark)
    build_marts_and_form_101(
        Books.from_folder(spark, data_dir), warehouse, report_date, opening_date
    )
    return warehouse.table(FORM_101).read()


def form_101_corrected(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Build the corrected Form 101 for each month in `period`, and return the stored reports."""
    warehouse = Warehouse.temporary(spark)
    report_dates = list(_get_report_dates(period.months).values())
    build_corrected_form_101(
        Books.from_folder(spark, data_dir),
        warehouse,
        report_dates,
        opening_date=period.eve,
    )
    return warehouse.table(CORRECTED_FORM_101).read()
