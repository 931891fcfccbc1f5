"""Append-only run log for loads and mart builds."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from ledgerhouse.operators.ordering import with_row_number
from ledgerhouse.schemas import RUN_LOG, ddl
from ledgerhouse.sources.folders import Folder
from ledgerhouse.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

# Process names and statuses expected by the bank's monitoring.
FULL_LOAD = "WAREHOUSE_REFRESH"
LOAD_PREFIX = "LOAD_"
TURNOVER_BUILD = "P_FILL_ACCOUNT_TURNOVER"
BALANCE_BUILD = "P_FILL_ACCOUNT_BALANCE"
REPORT_BUILD = "FILL_F101_ROUND_F"
STARTED = "STARTED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
OK = "ok"
SUCCESS_STATUSES = (COMPLETED, "SUCCESS", OK)
FAILURE_STATUSES = (FAILED, "ERROR")

_ENTRY_COLUMNS = {
    **{name: dtype for name, dtype in RUN_LOG.columns.items() if name != "log_id"},
    "for_date": "date",
    "delivery_id": "bigint",
}
_ORDER_COLUMNS = {"appended_ns": "bigint", "position": "bigint"}
_STORED_SCHEMA = ddl(_ENTRY_COLUMNS | _ORDER_COLUMNS)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the format stored in the log."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which is unaffected by time zone settings."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


@dataclass(frozen=True)
class LogEntry:
    process_name: str
    start_time: datetime
    end_time: datetime | None
    status: str
    rows_processed: int | None = None
    error_message: str | None = None
    for_date: date | None = None


class RunLog:
    """Parquet-backed run log. Each append writes to its own folder, so jobs can log concurrently."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def append(self, entries: DataFrame | Iterable[LogEntry]) -> None:
        """Append entries. Log columns missing from a DataFrame are filled with nulls."""
        if not isinstance(entries, DataFrame):
            entries = self._as_frame(entries)
        column_exprs = dict.fromkeys(_ENTRY_COLUMNS, "NULL") | {
            name: name for name in entries.columns
        }
        entries.selectExpr(
            *(
                f"CAST({column_exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in _ENTRY_COLUMNS.items()
            ),
            f"{time.time_ns()}L AS appended_ns",
            "monotonically_increasing_id() AS position",
        ).write.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def try_append(self, entries: DataFrame | Iterable[LogEntry]) -> None:
        """Append entries without failing the job if the log cannot be written."""
        try:
            self.append(entries)
        except Exception:
            logger.exception("could not write to the run log at %s", self.path)

    @contextmanager
    def watching(self, process_name: str) -> Iterator[datetime]:
        """Yield the start time of a step, and log the step as failed if it raises."""
        start_time = utc_now()
        try:
            yield start_time
        except Exception as error:
            self.try_append(
                [
                    LogEntry(
                        process_name,
                        start_time,
                        utc_now(),
                        FAILED,
                        error_message=str(error),
                    )
                ]
            )
            raise

    def read(self) -> DataFrame:
        """Return all entries in no particular order."""
        return self._stored().drop(*_ORDER_COLUMNS)

    def numbered(self) -> DataFrame:
        """Return all entries with a `log_id` assigned in insertion order, as the monitoring reports expect."""
        numbered_df = with_row_number(self._stored(), list(_ORDER_COLUMNS), "log_id")
        return numbered_df.select("log_id", *_ENTRY_COLUMNS)

    def stream(self) -> DataFrame:
        """Read the log as a stream, using each entry's append time as `log_id`."""
        entries = self.spark.readStream.schema(_STORED_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return entries.selectExpr("appended_ns AS log_id", *_ENTRY_COLUMNS)

    def _as_frame(self, entries: Iterable[LogEntry]) -> DataFrame:
        """Convert entries to a single-partition DataFrame, using strings to avoid time zone conversion of datetimes."""
        entries_json = json.dumps([asdict(entry) for entry in entries], default=str)
        schema = f"array<struct<{ddl(dict.fromkeys(_ENTRY_COLUMNS, 'string'))}>>"
        return self.spark.range(1, numPartitions=1).select(
            inline(from_json(lit(entries_json), schema))
        )

    def _stored(self) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(self.spark, _ENTRY_COLUMNS | _ORDER_COLUMNS)
        return self.spark.read.schema(_STORED_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
