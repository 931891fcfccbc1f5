"""Full run log reports, numbered by start time or by insertion order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ledgerhouse.functions.times import microseconds_between
from ledgerhouse.operators.ordering import with_row_number
from ledgerhouse.schemas import RUN_LOG
from ledgerhouse.sources.warehouse import read_run_log


def run_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return all log rows with their duration in microseconds, numbered by descending start time."""
    numbered = with_row_number(
        read_run_log(spark, folder), [desc("start_time"), desc("log_id")], "row_no"
    )
    return numbered.selectExpr(
        "row_no",
        "process_name",
        "start_time",
        "end_time",
        "status",
        "rows_processed",
        f"{microseconds_between('start_time', 'end_time')} AS duration_us",
        "error_message",
    )


def run_log_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all log rows, numbered consecutively in insertion order."""
    return with_row_number(read_run_log(spark, folder), ["log_id"], "row_no").select(
        "row_no", *RUN_LOG.columns
    )
