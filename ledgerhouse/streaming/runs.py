"""Stream the run log and match each run's start event with its outcome."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.schemas import RUN_LOG, TableSpec
from ledgerhouse.sources.run_log import FAILURE_STATUSES, STARTED, SUCCESS_STATUSES
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming.runner import read_stream, start_update_stream, upsert

RUN_STATES = TableSpec(
    "logs",
    "run_states",
    {
        "process_name": "string",
        "start_time": "timestamp_ntz",
        "has_start": "boolean",
        "outcome": "string",
        "end_time": "timestamp_ntz",
        "rows_processed": "bigint",
    },
    key=("process_name", "start_time"),
)


def run_states(log_df: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming log to one row per run. The latest non-start entry determines the outcome."""
    is_start = f"status = '{STARTED}'"
    outcome = f"""CASE WHEN closing.status IS NULL THEN 'unfinished'
                       WHEN closing.status IN {SUCCESS_STATUSES} THEN 'succeeded'
                       WHEN closing.status IN {FAILURE_STATUSES} THEN 'failed'
                       ELSE 'unknown' END"""
    return (
        log_df.groupBy(*RUN_STATES.key)
        .agg(
            expr(f"bool_or({is_start}) AS has_start"),
            expr(
                f"max(if({is_start}, NULL, struct(log_id, status, end_time, rows_processed))) AS closing"
            ),
        )
        .selectExpr(
            *RUN_STATES.key,
            "has_start",
            f"{outcome} AS outcome",
            "closing.end_time",
            "closing.rows_processed",
        )
    )


def start_run_monitor(
    log_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the run states table, so unfinished runs can be identified."""
    table = warehouse.table(RUN_STATES)
    return start_update_stream(
        run_states(log_df), partial(upsert, table), table, trigger_interval
    )


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available run log entries and return the state of each run."""
    warehouse = Warehouse.temporary(spark)
    start_run_monitor(
        read_stream(spark, data_dir, RUN_LOG), warehouse
    ).awaitTermination()
    return warehouse.table(RUN_STATES).read()
