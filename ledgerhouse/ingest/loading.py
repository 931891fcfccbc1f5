"""Full refresh of the detail tables from CSV extracts, for any number of deliveries at once.

A load overwrites the warehouse's detail tables, `ds/*`, which are also modified by merges, imports and truncations
and are the source of the marts. The new contents are the union of all deliveries in the landing directory,
deduplicated by key to keep the row from the latest delivery.

Deliveries can also be loaded `separately`, each as an independent ledger under `deliveries/`. A successfully loaded
file then overwrites only its own delivery's rows, and a failed or skipped file leaves them unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgerhouse import schemas
from ledgerhouse.errors import LoadFailedError
from ledgerhouse.ingest.layouts import DELIVERY_TABLE_KEY, filter_table_lines
from ledgerhouse.ingest.quality import REJECTED_LINES, rejected_lines
from ledgerhouse.ingest.validation import (
    HELD_BACK,
    ValidatedExtracts,
    validate_extracts,
)
from ledgerhouse.schemas import DETAIL_TABLES, TableSpec, per_delivery
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.run_log import (
    COMPLETED,
    FAILED,
    FULL_LOAD,
    LOAD_PREFIX,
    STARTED,
    utc_now,
    timestamp_literal,
)
from ledgerhouse.sources.tables import StagedWrite, Table
from ledgerhouse.sources.text_files import read_landing
from ledgerhouse.sources.updates import stage_groups
from ledgerhouse.sources.warehouse import Warehouse


def _build_log_entries(
    runs: DataFrame,
    process: str,
    started: datetime,
    ended: datetime | None = None,
    **fields,
) -> DataFrame:
    """Build one run log entry for each delivery in `runs`."""
    timestamps = {"start_time": timestamp_literal(started)} | (
        {"end_time": timestamp_literal(ended)} if ended else {}
    )
    return runs.withColumns(
        timestamps
        | {
            name: lit(value)
            for name, value in {"process_name": process, **fields}.items()
        }
    )


def _failure_log_fields(error: Exception) -> dict[str, str | None]:
    return {"status": FAILED, "error_message": str(error), "rows_processed": None}


@contextmanager
def _log_delivery_runs(
    warehouse: Warehouse, lines: DataFrame, process: str
) -> Iterator[datetime]:
    """Log each delivery in `lines` as started, yield the start time, and log each as failed if the block raises."""
    runs = lines.select("delivery_id").distinct()
    started = utc_now()
    warehouse.log.try_append(_build_log_entries(runs, process, started, status=STARTED))
    try:
        yield started
    except Exception as error:
        warehouse.log.try_append(
            _build_log_entries(
                runs, process, started, utc_now(), **_failure_log_fields(error)
            )
        )
        raise


@dataclass
class _TableWrite:
    """The state of a single table's write during a load."""

    table: Table
    started: datetime
    ended: datetime | None = None
    staged: StagedWrite | None = None
    error: Exception | None = None

    def stage(self, stage_fn: Callable[[Table], StagedWrite | None]) -> None:
        try:
            self.staged = stage_fn(self.table)
        except Exception as error:
            self.error = error
        self.ended = utc_now()

    def outcomes(self, runs: DataFrame) -> DataFrame:
        """Build the final run log entries for the deliveries included in this write."""
        runs_with_counts = runs.withColumnRenamed("rows_loaded", "rows_processed")
        failure_fields = _failure_log_fields(self.error) if self.error else {}
        return _build_log_entries(
            runs_with_counts,
            LOAD_PREFIX + self.table.spec.name,
            self.started,
            self.ended,
            **failure_fields,
        )


def _publish_in_order(writes: Sequence[_TableWrite]) -> Exception | None:
    """Publish writes until one fails, mark the remaining writes as failed, and return the first error."""
    for index, write in enumerate(writes):
        try:
            if write.staged:
                write.table.publish(write.staged)
        except Exception as error:
            write.error = error
        if write.error:
            for pending_write in writes[index + 1 :]:
                pending_write.error = LoadFailedError(
                    f"not published, because the write of {write.table.spec.name} failed"
                )
            return write.error
    return None


def _stage_rows(
    extracts: ValidatedExtracts, spec: TableSpec, separately: bool, table: Table
) -> StagedWrite | None:
    deliveries = extracts.completed_deliveries(spec)
    null_columns = dict.fromkeys(spec.unloaded, lit(None))
    if separately:
        return stage_groups(
            table, extracts.accepted_rows(spec).withColumns(null_columns), deliveries
        )
    return (
        None
        if deliveries.isEmpty()
        else table.stage(extracts.newest_rows(spec).withColumns(null_columns), None)
    )


def _write(
    extracts: ValidatedExtracts,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    separately: bool,
    logged_start: datetime | None = None,
) -> None:
    """Stage the tables concurrently, publish them in load order, and log each with its own start and end time."""
    attempts = extracts.outcomes.filter(f"status IN {COMPLETED, FAILED}")
    runs = [attempts.filter(col("table_name") == spec.name) for spec in specs]
    writes, start_entries = [], []
    for spec, table_runs in zip(specs, runs):
        writes.append(
            _TableWrite(
                warehouse.table(per_delivery(spec) if separately else spec),
                logged_start or utc_now(),
            )
        )
        start_entries.append(
            _build_log_entries(
                table_runs.select("delivery_id"),
                LOAD_PREFIX + spec.name,
                writes[-1].started,
                status=STARTED,
            )
        )
    if not logged_start:
        warehouse.log.try_append(reduce(DataFrame.union, start_entries))

    file_keys = attempts.select(*DELIVERY_TABLE_KEY)
    quarantine_write = _TableWrite(warehouse.table(REJECTED_LINES), utc_now())
    rejected = rejected_lines(extracts.lines).join(
        file_keys, DELIVERY_TABLE_KEY, "left_semi"
    )
    run_concurrently(
        warehouse.spark,
        partial(
            quarantine_write.stage,
            partial(stage_groups, rows=rejected, groups=file_keys),
        ),
        *(
            partial(write.stage, partial(_stage_rows, extracts, spec, separately))
            for spec, write in zip(specs, writes)
        ),
    )
    error = _publish_in_order([quarantine_write, *writes])
    warehouse.log.try_append(
        reduce(DataFrame.union, map(_TableWrite.outcomes, writes, runs))
    )
    if error:
        raise error


def load_table(
    lines: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    *,
    separately: bool = False,
    skip_failed: bool = False,
) -> DataFrame:
    """Load one table, ignoring the deliveries' other files, and return the outcomes.

    If any delivery's file fails, the table is left unchanged. With `skip_failed`, the remaining files are loaded.
    """
    with _log_delivery_runs(
        warehouse, filter_table_lines(lines, [spec]), LOAD_PREFIX + spec.name
    ) as started:
        extracts = validate_extracts(
            lines, [spec], together=not (separately or skip_failed)
        )
    _write(extracts, warehouse, [spec], separately, started)
    return extracts.outcomes


def load_all_tables(
    lines: DataFrame,
    warehouse: Warehouse,
    *,
    separately: bool = False,
    skip_failed: bool = False,
) -> DataFrame:
    """Load the six tables in order, stopping at the first failure, and return the outcomes.

    A failure stops all deliveries. With `separately` or `skip_failed`, it stops only the affected delivery.
    """
    with _log_delivery_runs(warehouse, lines, FULL_LOAD) as started:
        extracts = validate_extracts(
            lines, DETAIL_TABLES, together=not (separately or skip_failed)
        )
        _write(extracts, warehouse, DETAIL_TABLES, separately)
    warehouse.log.try_append(
        _build_log_entries(
            summarize_delivery_outcomes(extracts.outcomes),
            FULL_LOAD,
            started,
            utc_now(),
        )
    )
    return extracts.outcomes


def summarize_delivery_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each delivery's status: 'COMPLETED' if all its tables loaded, otherwise 'FAILED' with the first error."""
    first_error_expr = "min_by(concat(table_name, ': ', error_message), load_order) FILTER (WHERE error_message IS NOT NULL)"
    return outcomes.groupBy("delivery_id").agg(
        expr(
            f"if(bool_and(status = '{COMPLETED}'), '{COMPLETED}', '{FAILED}') AS status"
        ),
        expr(f"{first_error_expr} AS error_message"),
    )


def raise_on_failure(outcomes: DataFrame) -> None:
    """Raise `LoadFailedError` if there are no deliveries, or if any did not load completely."""
    if outcomes.isEmpty():
        raise LoadFailedError("the landing folder holds no extracts")
    failed = summarize_delivery_outcomes(outcomes).filter(f"status = '{FAILED}'")
    root_cause_expr = f"min(struct(endswith(error_message, '{HELD_BACK}'), delivery_id, error_message))"
    failed_count, first_failure = failed.selectExpr("count(*)", root_cause_expr).first()
    if failed_count:
        raise LoadFailedError(
            f"{failed_count} delivery(ies) did not load completely; tables that did load stay loaded. "
            f"The first is delivery {first_failure.delivery_id}, {first_failure.error_message}"
        )


def refresh_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    only: TableSpec | None = None,
    *,
    separately: bool = False,
    skip_failed: bool = False,
    quoted_breaks: bool = False,
) -> DataFrame:
    """Load the six tables, or `only` one, from the CSV files in a landing directory into a warehouse directory.

    With `quoted_breaks`, a quoted field may span multiple lines. If any delivery fails, raises `LoadFailedError`
    after loading everything that can be loaded.
    """
    lines = read_landing(spark, landing_dir, quoted_breaks)
    warehouse = Warehouse(spark, warehouse_dir)
    load_fn = partial(load_table, spec=only) if only else load_all_tables
    outcomes = load_fn(lines, warehouse, separately=separately, skip_failed=skip_failed)
    raise_on_failure(outcomes)
    return outcomes


def load_warehouse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load all six tables of every delivery, and return the status and row counts of each."""
    outcomes = load_all_tables(
        read_landing(spark, landing_dir), Warehouse.temporary(spark), separately=True
    )
    return outcomes.drop("error_message")


def _load_and_read(spark: SparkSession, landing_dir: str, spec: TableSpec) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    load_table(read_landing(spark, landing_dir), warehouse, spec, separately=True)
    return warehouse.table(per_delivery(spec)).read().drop(*spec.unloaded)


def load_balances(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the balance snapshots of every delivery, and read them back."""
    return _load_and_read(spark, landing_dir, schemas.SNAPSHOTS)


def load_postings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the postings of every delivery, and read them back."""
    return _load_and_read(spark, landing_dir, schemas.POSTINGS)


def load_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the account versions of every delivery, and read them back."""
    return _load_and_read(spark, landing_dir, schemas.ACCOUNTS)


def load_currencies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the currency versions of every delivery, and read them back."""
    return _load_and_read(spark, landing_dir, schemas.CURRENCIES)


def load_exchange_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the exchange rates of every delivery, and read them back."""
    return _load_and_read(spark, landing_dir, schemas.RATES)


def load_ledger_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the chart of accounts of every delivery, and read its twelve loaded columns back."""
    return _load_and_read(spark, landing_dir, schemas.CHART)


def truncate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings, truncate the table, and return its log entry with the row counts before and after."""
    warehouse = Warehouse.temporary(spark)
    table = warehouse.table(schemas.POSTINGS)
    table.replace_all(Books.from_folder(spark, data_dir).postings)
    count_before = table.read().count()
    warehouse.truncate(schemas.POSTINGS)
    count_after = table.read().count()
    return warehouse.log.read().selectExpr(
        "process_name",
        "status",
        "rows_processed",
        f"{count_before}L AS rows_before",
        f"{count_after}L AS rows_after",
    )
