"""Run log analysis: failure streaks, overlapping loads, stale balances and load durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.functions.times import seconds_between
from ledgerhouse.operators.ordering import with_running_totals
from ledgerhouse.periods import FIRST_QUARTER, Period, to_sql_date_array
from ledgerhouse.sources.run_log import (
    BALANCE_BUILD,
    COMPLETED,
    FAILURE_STATUSES,
    LOAD_PREFIX,
    OK,
    STARTED,
    SUCCESS_STATUSES,
)
from ledgerhouse.sources.warehouse import read_run_log

_IS_TABLE_LOAD = f"startswith(process_name, '{LOAD_PREFIX}')"


def run_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaks of consecutive failed runs per process, with the last error and the recovery time."""
    outcome_expr = f"struct(status IN {FAILURE_STATUSES} AS failed, error_message)"
    runs = (
        read_run_log(spark, folder)
        .filter(f"status IN {FAILURE_STATUSES + SUCCESS_STATUSES}")
        .groupBy("process_name", "start_time")
        .agg(expr(f"max_by({outcome_expr}, log_id) AS outcome"))
        .select("process_name", "start_time", "outcome.*")
    )
    # Gaps and islands: a streak's failures and the success that ends it share the same count of prior successes.
    runs_with_counts = with_running_totals(
        runs, ["process_name"], ["start_time"], {"successes": "if(failed, 0, 1)"}
    )
    return (
        runs_with_counts.groupBy(
            "process_name", expr("successes - if(failed, 0, 1) AS streak")
        )
        .agg(
            expr("min(start_time) FILTER (WHERE failed) AS first_start"),
            expr("max(start_time) FILTER (WHERE failed) AS last_start"),
            expr("count_if(failed) AS failures"),
            expr(
                "max_by(error_message, start_time) FILTER (WHERE failed) AS last_error"
            ),
            expr("max(start_time) FILTER (WHERE NOT failed) AS recovered_at"),
        )
        .filter("failures > 0")
        .drop("streak")
    )


def overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return loads that overlap other loads of the same table, with the number of overlaps.

    A load's overlap count is the number of loads that start before it ends, minus those that end by the time it
    starts, minus one for itself. A sweep line over each table's events gives both counts, avoiding a self-join.
    """
    load_keys = ["process_name", "start_time", "end_time"]
    events = (
        read_run_log(spark, folder)
        .filter(f"{_IS_TABLE_LOAD} AND status != '{STARTED}' AND end_time > start_time")
        .groupBy(*load_keys)
        .agg(expr("min(log_id) AS log_id"))
        .selectExpr("*", "stack(2, start_time, 1, end_time, 0) AS (moment, is_start)")
    )
    count_exprs = {"started": "is_start", "ended": "1 - is_start"}
    return (
        with_running_totals(
            events, ["process_name"], ["moment", "is_start"], count_exprs
        )
        .groupBy("log_id", *load_keys)
        .agg(expr("sum(if(is_start = 1, -ended, started)) - 1 AS other_loads"))
        .filter("other_loads > 0")
    )


def stale_balance_days(
    spark: SparkSession, folder: str, period: Period = FIRST_QUARTER.with_eve
) -> DataFrame:
    """Return the build state of each balance day and whether it must be rerun.

    A day is missing if it was never built, and stale if the previous day, which it depends on, was built after it.
    """
    prefix = f"{BALANCE_BUILD} for "
    builds = (
        read_run_log(spark, folder)
        .filter(f"status = '{OK}' AND startswith(process_name, '{prefix}')")
        .groupBy("process_name")
        .agg(
            expr("count(DISTINCT start_time) AS builds"),
            expr("max(start_time) AS last_built"),
        )
    )
    days = spark.sql(f"SELECT explode({to_sql_date_array(period.days)}) AS on_date")
    state_expr = """CASE WHEN last_built IS NULL THEN 'missing'
                    WHEN lag(last_built) OVER (ORDER BY on_date) > last_built THEN 'stale'
                    ELSE 'built' END"""
    # Unpartitioned windows are safe here: they process one row per day of the period, regardless of log size.
    return (
        days.selectExpr("on_date", f"concat('{prefix}', on_date) AS process_name")
        .join(builds, "process_name", "left")
        .selectExpr(
            "on_date",
            "coalesce(builds, 0) AS builds",
            "last_built",
            f"{state_expr} AS state",
        )
        .selectExpr(
            "*", "bool_or(state != 'built') OVER (ORDER BY on_date) AS must_rerun"
        )
    )


def load_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares linear regression of load duration in seconds on row count for each table."""
    return (
        read_run_log(spark, folder)
        .filter(f"{_IS_TABLE_LOAD} AND status IN ('{COMPLETED}', 'SUCCESS')")
        .filter("rows_processed IS NOT NULL AND end_time >= start_time")
        .selectExpr(
            "*",
            f"CAST({seconds_between('start_time', 'end_time')} AS double) AS seconds",
        )
        .groupBy("process_name")
        .agg(
            expr("count(*) AS runs"),
            expr("min(rows_processed) < max(rows_processed) AS rows_vary"),
            expr("min(seconds) < max(seconds) AS seconds_vary"),
            expr("regr_intercept(seconds, rows_processed) AS intercept"),
            expr("regr_slope(seconds, rows_processed) AS slope"),
            expr("regr_r2(seconds, rows_processed) AS explained"),
        )
        .selectExpr(
            "process_name",
            "runs",
            "if(rows_vary, intercept, NULL) AS fixed_seconds",
            "if(rows_vary, slope, NULL) AS seconds_per_row",
            "if(rows_vary AND seconds_vary, explained, NULL) AS r_squared",
        )
    )
