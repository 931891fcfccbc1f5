"""Incremental merge of deliveries into the detail tables by key, as an alternative to a full refresh.

Only validated files are merged, and key conflicts are resolved in favor of the latest delivery. Only changed
partitions are rewritten, and they are published atomically, so a failure leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgerhouse.ingest.validation import MISSING, validate_extracts
from ledgerhouse.schemas import ACCOUNTS, SNAPSHOTS, TableSpec
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.inputs import read_input
from ledgerhouse.sources.run_log import COMPLETED, LogEntry, utc_now
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.text_files import read_landing
from ledgerhouse.sources.updates import upsert
from ledgerhouse.sources.warehouse import Warehouse


def upsert_snapshots(table: Table, incoming: DataFrame) -> DataFrame:
    """Upsert balance snapshots, and return the incoming rows with the `action` taken for each."""
    existing = table.read().selectExpr(
        *SNAPSHOTS.key, "struct(currency_rk, balance_out) AS stored"
    )
    action_expr = """CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN stored <=> struct(currency_rk, balance_out) THEN 'unchanged'
                     ELSE 'updated' END"""
    joined = incoming.join(existing, list(SNAPSHOTS.key), "left")
    changes = materialize(joined.withColumn("action", expr(action_expr)).drop("stored"))
    upsert(table, changes.filter("action != 'unchanged'"))
    return changes


def merge_versions(table: Table, incoming: DataFrame) -> DataFrame:
    """Upsert account versions (SCD Type 2), end-dating any version of those accounts that overlaps the next one.

    Returns the incoming and end-dated rows, with their `delivery_id` (null for an existing row) and `shortened` flag.
    """
    existing_versions = table.read().join(
        incoming.select("account_rk"), "account_rk", "left_semi"
    )
    # An incoming row sorts right after the existing row with the same key. The existing row's `next_start` then
    # equals its own start date, so it is filtered out.
    window_spec = (
        "PARTITION BY account_rk ORDER BY data_actual_date, delivery_id NULLS FIRST"
    )
    changes = materialize(
        incoming.unionByName(existing_versions, allowMissingColumns=True)
        .selectExpr("*", f"lead(data_actual_date) OVER ({window_spec}) AS next_start")
        .filter("next_start IS DISTINCT FROM data_actual_date")
        .withColumn("shortened", expr("(data_actual_end_date >= next_start) IS TRUE"))
        .withColumn(
            "data_actual_end_date",
            expr("if(shortened, next_start - 1, data_actual_end_date)"),
        )
        .filter("shortened OR delivery_id IS NOT NULL")
        .drop("next_start")
    )
    # Exclude unchanged rows so that merging them again does not mark any mart as stale.
    upsert(
        table,
        materialize(
            changes.select(*table.spec.columns).subtract(
                existing_versions.select(*table.spec.columns)
            )
        ),
    )
    return changes


def merge_deliveries(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the delivered snapshots and account versions into `ds/ft_balance_f` and `ds/md_account_d`.

    A delivery need not contain both files. Files that fail validation are excluded. Returns the outcomes.
    """

    def merge_table(
        spec: TableSpec, merge_fn: Callable[[Table, DataFrame], DataFrame]
    ) -> DataFrame:
        process = f"MERGE_{spec.name}"
        with warehouse.log.watching(process) as started:
            extracts = validate_extracts(lines, [spec])
            merged_count = merge_fn(
                warehouse.table(spec), extracts.newest_rows(spec)
            ).count()
            warehouse.log.try_append(
                [LogEntry(process, started, utc_now(), COMPLETED, merged_count)]
            )
        return extracts.outcomes.filter(f"status != '{MISSING}'")

    snapshot_outcomes, account_outcomes = run_concurrently(
        warehouse.spark,
        lambda: merge_table(SNAPSHOTS, upsert_snapshots),
        lambda: merge_table(ACCOUNTS, merge_versions),
    )
    return snapshot_outcomes.unionByName(account_outcomes)


def _load_merge_inputs(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[Table, DataFrame]:
    table = Warehouse.temporary(spark).table(spec)
    incoming, _ = run_concurrently(
        spark,
        lambda: validate_extracts(read_landing(spark, data_dir), [spec]).newest_rows(
            spec
        ),
        lambda: table.replace_all(read_input(spark, data_dir, spec)),
    )
    return table, incoming


def upsert_balance_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered snapshots, and return the full table with the merge action for each row."""
    table, incoming = _load_merge_inputs(spark, data_dir, SNAPSHOTS)
    changes = upsert_snapshots(table, incoming).select(
        *SNAPSHOTS.key, "action", "delivery_id"
    )
    return (
        table.read()
        .join(changes, list(SNAPSHOTS.key), "left")
        .fillna({"action": "kept"})
    )


def merge_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered account versions, and return the full history with each row's source delivery."""
    table, incoming = _load_merge_inputs(spark, data_dir, ACCOUNTS)
    changes = merge_versions(table, incoming).select(
        *ACCOUNTS.key, "delivery_id", "shortened"
    )
    merged = (
        table.read()
        .join(changes, list(ACCOUNTS.key), "left")
        .fillna({"shortened": False})
    )
    return merged.select(*ACCOUNTS.columns, "delivery_id", "shortened")


def _find_key_conflicts(lines: DataFrame, spec: TableSpec) -> DataFrame:
    date_column, id_column = spec.key
    value_columns = ", ".join(
        name for name in spec.loaded_columns if name not in spec.key
    )
    return (
        validate_extracts(lines, [spec])
        .accepted_rows(spec)
        .groupBy(
            lit(spec.name).alias("table_name"),
            col(date_column).alias("key_date"),
            id_column,
        )
        .agg(
            expr("count(*) AS deliveries"),
            expr(f"count(DISTINCT struct({value_columns})) AS variants"),
            expr("max(delivery_id) AS winning_delivery_id"),
        )
        .filter("variants > 1")
    )


def delivery_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report snapshot and account version conflicts between deliveries, which a merge would resolve silently."""
    lines = read_landing(spark, landing_dir)
    snapshot_conflicts, account_conflicts = run_concurrently(
        spark,
        lambda: _find_key_conflicts(lines, SNAPSHOTS),
        lambda: _find_key_conflicts(lines, ACCOUNTS),
    )
    return snapshot_conflicts.unionByName(account_conflicts)
