"""Reports on the corrected daily balances, computed from constant-balance intervals rather than one row per day."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.functions.accounts import LEDGER_ACCOUNT
from ledgerhouse.functions.money import (
    convert_currency,
    to_money,
    sum_money,
    round_to_cents,
)
from ledgerhouse.marts.balances import fill_idle_days
from ledgerhouse.marts.corrected_balances import (
    compute_balance_intervals,
    get_balances_on,
    compute_closing_intervals,
)
from ledgerhouse.operators.currency import get_daily_rates, with_rate
from ledgerhouse.operators.legs import posting_legs
from ledgerhouse.operators.versions import (
    CURRENCY_VERSION_COLUMNS,
    join_effective_version,
)
from ledgerhouse.periods import FIRST_QUARTER, Period, sql_date
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

DORMANT_AFTER_DAYS = 45
# Aging buckets in ascending order, each mapped to its inclusive upper bound in days.
AGE_BUCKETS = {"age_0_7": 7, "age_8_30": 30, "age_31_60": 60}
OLDEST_BUCKET = "age_over_60"

_INTERVAL_DAYS_SQL = "datediff(last_day, on_date) + 1"


def average_daily_balances(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Compute each account's monthly average, minimum and maximum balance over the days it was open."""

    def build_weighted_avg_sql(balance_col: str) -> str:
        # These decimal types give the quotient a scale of 11, enough to avoid double rounding when rounding to cents.
        return round_to_cents(
            f"CAST(sum({balance_col} * days) AS decimal(25,8)) / CAST(sum(days) AS decimal(2,0))"
        )

    month_diff_sql = (
        "(year(last_day) - year(on_date)) * 12 + month(last_day) - month(on_date)"
    )
    overlap_days_sql = "datediff(least(last_day, last_day(month_start)), greatest(on_date, month_start)) + 1"
    return (
        compute_balance_intervals(Books.from_folder(spark, data_dir), period)
        .filter(period.holds("on_date"))
        .selectExpr("*", f"explode(sequence(0, {month_diff_sql})) AS month_offset")
        .selectExpr(
            "*", "add_months(trunc(on_date, 'month'), month_offset) AS month_start"
        )
        .selectExpr("*", f"CAST({overlap_days_sql} AS decimal(2,0)) AS days")
        .groupBy("account_rk", "month_start")
        .agg(
            expr("CAST(sum(days) AS int) AS open_days"),
            expr(f"{build_weighted_avg_sql('balance_out')} AS avg_balance"),
            expr(f"{build_weighted_avg_sql('balance_out_rub')} AS avg_balance_rub"),
            expr("min(balance_out_rub) AS min_balance_rub"),
            expr("max(balance_out_rub) AS max_balance_rub"),
        )
    )


def daily_trial_balance(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Sum open accounts' opening balance, turnover and closing balance in roubles, per ledger account and day."""
    group_cols = ["ledger_account", "characteristic"]
    label_exprs = [f"{LEDGER_ACCOUNT} AS ledger_account", "char_type AS characteristic"]
    # An interval's turnover falls on its first day. Its balance is the closing balance of each day it covers
    # and the opening balance of the following day.
    return (
        compute_balance_intervals(
            Books.from_folder(spark, data_dir), period, label_exprs
        )
        .groupBy(*group_cols, expr("on_date AS since"), expr("last_day AS until"))
        .agg(
            sum_money("balance_out_rub"),
            sum_money("debet_amount_rub"),
            sum_money("credit_amount_rub"),
        )
        .selectExpr("*", "explode(sequence(since, until + 1)) AS on_date")
        .filter(period.holds("on_date"))
        .groupBy("on_date", *group_cols)
        .agg(
            sum_money("if(on_date > since, balance_out_rub, 0)", "balance_in"),
            sum_money(
                "if(on_date = since, coalesce(debet_amount_rub, 0), 0)", "turn_deb"
            ),
            sum_money(
                "if(on_date = since, coalesce(credit_amount_rub, 0), 0)", "turn_cre"
            ),
            sum_money("if(on_date <= until, balance_out_rub, 0)", "balance_out"),
        )
    )


def currency_revaluation(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Revalue month-end foreign-currency balances at that day's rate and compare them with their booked rouble value.

    The marts never revalue, so the difference is the unbooked FX gain or loss. It is null when the rate is missing.
    """
    books = Books.from_folder(spark, data_dir)
    is_rouble_sql = books.conventions.is_rouble
    fx_accounts_df = books.accounts.filter(f"NOT {is_rouble_sql}").select("account_rk")
    intervals_df = compute_balance_intervals(
        books, period, [f"{is_rouble_sql} AS is_rub"], only=fx_accounts_df
    ).filter("NOT is_rub")
    return (
        with_rate(
            get_balances_on(intervals_df, period.month_ends),
            get_daily_rates(books.rates, period.month_ends),
        )
        .selectExpr(
            "on_date",
            "account_rk",
            "currency_rk",
            "balance_out",
            "if(rate_missing, NULL, rate) AS rate",
            "balance_out_rub AS booked_rub",
        )
        .selectExpr("*", f"{convert_currency('balance_out', places=2)} AS revalued_rub")
        .selectExpr("*", f"{to_money('revalued_rub - booked_rub')} AS adjustment")
    )


def currency_position(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Compute the bank's open position (assets minus liabilities) per day and currency.

    The position is reported both in the native currency and in roubles at that day's rate.
    """
    books = Books.from_folder(spark, data_dir)
    # Pre-aggregate intervals with the same bounds, so the cost of exploding to daily rows is independent of data volume.
    positions_df = (
        compute_balance_intervals(books, period)
        .groupBy("currency_rk", "on_date", "last_day")
        .agg(
            expr("sum(if(is_asset, balance_out, 0)) AS assets"),
            expr("sum(if(is_asset, 0, balance_out)) AS liabilities"),
        )
        .transform(fill_idle_days)
        .groupBy("on_date", "currency_rk")
        .agg(sum_money("assets"), sum_money("liabilities"))
        .selectExpr("*", f"{to_money('assets - liabilities')} AS net_position")
    )
    positions_with_code_df = join_effective_version(
        positions_df,
        books.currencies,
        CURRENCY_VERSION_COLUMNS,
        ["code_iso_char"],
        how="left",
    )
    return with_rate(
        positions_with_code_df, get_daily_rates(books.rates, period.with_eve.days)
    ).selectExpr(
        "on_date",
        "currency_rk",
        "code_iso_char",
        "assets",
        "liabilities",
        "net_position",
        f"{convert_currency('net_position', places=2)} AS net_position_rub",
    )


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    period: Period = FIRST_QUARTER,
    idle_for: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Return accounts open at period end with no postings in the last `idle_for` days, and their closing balances."""
    books = Books.from_folder(spark, data_dir)
    last_postings_df = (
        posting_legs(books.postings.filter(f"oper_date <= {sql_date(period.last)}"))
        .groupBy("account_rk")
        .agg(expr("max(on_date) AS last_posting_date"))
    )
    # Materialize so that Spark knows the size and, if it is small, filters out other accounts' postings before aggregating.
    dormant_df = materialize(
        books.accounts.select("account_rk")
        .distinct()
        .join(last_postings_df, "account_rk", "left")
        .selectExpr(
            "*", f"datediff({sql_date(period.last)}, last_posting_date) AS idle_days"
        )
        .filter(f"idle_days IS NULL OR idle_days >= {int(idle_for)}")
    )
    closing_balances_df = get_balances_on(
        compute_balance_intervals(books, period, only=dormant_df), [period.last]
    )
    return dormant_df.join(
        closing_balances_df.select("account_rk", "balance_out", "balance_out_rub"),
        "account_rk",
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Find each run of consecutive days on which an account's native-currency balance was negative."""
    # Gaps and islands: last_day minus the cumulative count of negative days is constant within a run
    # and increases after any gap.
    cumulative_days_sql = (
        f"sum({_INTERVAL_DAYS_SQL}) OVER (PARTITION BY account_rk ORDER BY on_date)"
    )
    return (
        compute_balance_intervals(Books.from_folder(spark, data_dir), period)
        .filter("balance_out < 0")
        .selectExpr("*", f"unix_date(last_day) - {cumulative_days_sql} AS spell")
        .groupBy("account_rk", "spell")
        .agg(
            expr("min(on_date) AS start_date"),
            expr("max(last_day) AS end_date"),
            expr(
                "min(struct(balance_out AS lowest_balance, on_date AS lowest_date)) AS lowest"
            ),
        )
        .selectExpr(
            "account_rk",
            "start_date",
            "end_date",
            "datediff(end_date, start_date) + 1 AS spell_days",
            "lowest.*",
            f"end_date = {sql_date(period.last)} AS still_open",
        )
    )


def asset_balance_aging(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Split each asset account's positive closing balance into aging buckets, settling the oldest debits first (FIFO).

    Any amount not covered by the period's debits comes from the opening balance and goes into the oldest bucket.
    """
    period_end_sql = sql_date(period.last)
    recent_debit_aggs = (
        expr(
            f"sum(if(debet_amount > 0 AND on_date >= {period_end_sql} - {days}, debet_amount, 0)) AS within_{days}"
        )
        for days in AGE_BUCKETS.values()
    )
    # Cumulative balance up to each bucket's age limit; each bucket is the difference between consecutive values.
    cumulative_exprs = [
        "0",
        *(f"least(balance_out, within_{days})" for days in AGE_BUCKETS.values()),
        "balance_out",
    ]
    bucket_exprs = (
        f"{to_money(f'{current_total} - {previous_total}')} AS {name}"
        for name, (previous_total, current_total) in zip(
            [*AGE_BUCKETS, OLDEST_BUCKET], pairwise(cumulative_exprs)
        )
    )
    return (
        compute_closing_intervals(Books.from_folder(spark, data_dir), period)
        .groupBy("account_rk")
        .agg(
            expr(
                f"max(if(is_asset AND last_day = {period_end_sql}, balance_out, NULL)) AS balance_out"
            ),
            *recent_debit_aggs,
        )
        .filter("balance_out > 0")
        .selectExpr("account_rk", "balance_out", *bucket_exprs)
    )
