"""Reports on turnover and on the trial balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.functions.accounts import LEDGER_ACCOUNT, chart_number
from ledgerhouse.functions.money import to_money, sum_money
from ledgerhouse.marts.lookups import convert_postings_to_roubles
from ledgerhouse.marts.trial_balance import compute_corrected_form_101
from ledgerhouse.marts.turnover import compute_corrected_turnover
from ledgerhouse.operators.versions import CHART_VERSION_COLUMNS, join_effective_version
from ledgerhouse.periods import FIRST_QUARTER, Period
from ledgerhouse.schemas import REPORT_FIGURES
from ledgerhouse.sources.books import Books

_GROSS_AMOUNT_SQL = to_money(
    "coalesce(abs(credit_amount_rub), 0) + coalesce(abs(debet_amount_rub), 0)"
)


def top_accounts_by_turnover(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` accounts by gross turnover per ledger account and month, with their share of the total."""
    books = Books.from_folder(spark, data_dir)
    group_cols = ["month_start", "ledger_account"]
    account_turnover_df = (
        compute_corrected_turnover(
            books, books.booking_days(), [f"{LEDGER_ACCOUNT} AS ledger_account"]
        )
        .selectExpr("*", "trunc(on_date, 'month') AS month_start")
        .groupBy(*group_cols, "account_rk")
        .agg(sum_money(_GROSS_AMOUNT_SQL, "gross_rub"))
    )
    # A ranking-only window lets each task keep just its local top N. Adding a windowed total would prevent that.
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY gross_rub DESC, account_rk)"
    top_accounts_df = account_turnover_df.selectExpr(
        "*", f"{rank_sql} AS place"
    ).filter(f"place <= {int(places)}")
    totals_df = account_turnover_df.groupBy(*group_cols).agg(
        expr("sum(gross_rub) AS total")
    )
    share_sql = "try_divide(CAST(gross_rub AS double), CAST(total AS double))"
    join_condition = expr(
        " AND ".join(f"{name} <=> total_{name}" for name in group_cols)
    )
    return top_accounts_df.join(
        totals_df.withColumnsRenamed({name: f"total_{name}" for name in group_cols}),
        join_condition,
    ).selectExpr(
        *group_cols, "place", "account_rk", "gross_rub", f"{share_sql} AS share"
    )


def unusual_turnover_days(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 28,
    min_history: int = 8,
    factor: int = 20,
) -> DataFrame:
    """Find days on which an account's gross turnover exceeds `factor` times its rolling median over recent active days."""
    books = Books.from_folder(spark, data_dir)
    lookback_window_sql = (
        "OVER (PARTITION BY account_rk ORDER BY day_no "
        f"RANGE BETWEEN {int(lookback_days)} PRECEDING AND 1 PRECEDING)"
    )
    return (
        compute_corrected_turnover(books, books.booking_days())
        .selectExpr(
            "on_date",
            "account_rk",
            f"{_GROSS_AMOUNT_SQL} AS gross_rub",
            "unix_date(on_date) AS day_no",
        )
        .selectExpr("*", f"collect_list(gross_rub) {lookback_window_sql} AS history")
        .selectExpr(
            "on_date",
            "account_rk",
            "gross_rub",
            "size(history) AS history_days",
            "get(sort_array(history), shiftright(size(history) - 1, 1)) AS median_rub",
        )
        .filter(
            f"history_days >= {int(min_history)} AND gross_rub > {int(factor)} * median_rub AND median_rub > 0"
        )
    )


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly turnover by debited and credited ledger account. An unknown ledger account appears as null."""
    return (
        convert_postings_to_roubles(
            Books.from_folder(spark, data_dir), labels=[f"{LEDGER_ACCOUNT} AS ledger"]
        )
        .groupBy(
            expr("trunc(oper_date, 'month') AS month_start"),
            "debet_ledger",
            "credit_ledger",
        )
        .agg(
            expr("count(*) AS postings"),
            sum_money("debet_amount_rub", "debet_rub"),
            sum_money("credit_amount_rub", "credit_rub"),
        )
    )


def trial_balance_rollup(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Roll up the corrected Form 101 into subtotals by first-order account, section and chapter, plus a grand total."""
    books = Books.from_folder(spark, data_dir)
    group_cols = ["from_date", "characteristic"]
    rollup_cols = ["chapter", "section_number", "ledger1_account"]
    level_sql = """CASE WHEN grouping(chapter) = 1 THEN 'total'
                    WHEN grouping(section_number) = 1 THEN 'chapter'
                    WHEN grouping(ledger1_account) = 1 THEN 'section'
                    ELSE 'ledger1' END"""
    report_df = join_effective_version(
        compute_corrected_form_101(books, period.months, period.eve),
        books.chart,
        CHART_VERSION_COLUMNS,
        ["section_number", "ledger1_account"],
        day="to_date",
        entity=chart_number("ledger_account"),
        how="left",
    )
    return (
        report_df.groupingSets(
            [group_cols + rollup_cols[:depth] for depth in range(len(rollup_cols) + 1)],
            *group_cols,
            *rollup_cols,
        )
        .agg(
            expr(f"{level_sql} AS level"),
            *(
                sum_money(f"coalesce({measure}_total, 0)", measure)
                for measure in REPORT_FIGURES
            ),
        )
        .select(*group_cols, "level", *rollup_cols, *REPORT_FIGURES)
    )
