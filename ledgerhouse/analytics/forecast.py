"""Forecasts of daily posting leg counts per ledger account.

Each ledger account's training volume is distributed across weekdays using its own weekly seasonality, smoothed
towards a global prior. High-volume ledger accounts mostly follow their own seasonality; low-volume ones, whose
counts are mostly noise, rely on the prior.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.functions.accounts import LEDGER_ACCOUNT
from ledgerhouse.marts.turnover import get_legs_on
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    join_effective_version,
)
from ledgerhouse.periods import Period, to_sql_date_array
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

TRAINING_PERIOD = Period(date(2018, 1, 1), date(2018, 2, 28))
FORECAST_HORIZON = Period(date(2018, 3, 1), date(2018, 3, 31))
# Weight of the global weekly seasonality prior, as a pseudo-count of legs per ledger account.
PRIOR_LEGS = 500

_WEEKDAYS = range(7)


def forecast_daily_legs(
    daily_counts_df: DataFrame, training: Period, horizon: Period
) -> DataFrame:
    """Compute `forecast_legs` for each day of the horizon and each ledger account with `legs` in the training period."""
    weekday_counts_sql = ", ".join(
        f"sum(if(weekday(on_date) = {weekday}, legs, 0))" for weekday in _WEEKDAYS
    )
    history_df = (
        daily_counts_df.filter(training.holds("on_date"))
        .groupBy("ledger_account")
        .agg(
            expr("sum(legs) AS legs"),
            expr(f"array({weekday_counts_sql}) AS by_weekday"),
        )
    )
    # Cap each ledger account's weight so that one high-volume account cannot dominate the prior. The weights
    # are integers, so their sum is deterministic regardless of task order.
    prior_weight_exprs = (
        f"sum(floor(1000D * by_weekday[{weekday}] / legs * least(legs, {PRIOR_LEGS})))"
        for weekday in _WEEKDAYS
    )
    prior_weights = history_df.selectExpr(
        f"array({', '.join(prior_weight_exprs)})"
    ).scalar()

    prior_share_sql = (
        "usual[weekday] / aggregate(usual, 0L, (total, votes) -> total + votes)"
    )
    smoothed_share_sql = f"(by_weekday[weekday] + {PRIOR_LEGS} * {prior_share_sql}) / (legs + {PRIOR_LEGS})"
    weekday_occurrences = Counter(day.weekday() for day in training.days)
    training_days_sql = f"array{tuple(max(weekday_occurrences[weekday], 1) for weekday in _WEEKDAYS)}[weekday]"
    return (
        history_df.withColumn("usual", prior_weights)
        .selectExpr("*", f"explode({to_sql_date_array(horizon.days)}) AS on_date")
        .selectExpr("*", "weekday(on_date) AS weekday")
        .selectExpr(
            "ledger_account",
            "on_date",
            f"legs * {smoothed_share_sql} / {training_days_sql} AS forecast_legs",
        )
    )


def posting_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    training: Period = TRAINING_PERIOD,
    horizon: Period = FORECAST_HORIZON,
) -> DataFrame:
    """Return forecast and actual leg counts per ledger account for each day of the horizon."""
    books = Books.from_folder(spark, data_dir)
    days = training.days + horizon.days
    legs_df = get_legs_on(books, days)
    daily_counts_df = materialize(
        join_effective_version(
            legs_df,
            books.accounts,
            ACCOUNT_VERSION_COLUMNS,
            [f"{LEDGER_ACCOUNT} AS ledger_account"],
            days=days,
        )
        .groupBy("ledger_account", "on_date")
        .agg(expr("count(*) AS legs"))
    )
    return (
        forecast_daily_legs(daily_counts_df, training, horizon)
        .join(daily_counts_df, ["ledger_account", "on_date"], "left")
        .selectExpr(
            "ledger_account",
            "on_date",
            "coalesce(legs, 0) AS actual_legs",
            "forecast_legs",
        )
    )
