"""Row-level table updates, implemented as an anti-join that rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.sources.tables import NULL_PARTITION, StagedWrite, Table


def _find_affected_partitions(table: Table, groups: DataFrame) -> set[str]:
    """Return existing partitions that may contain the groups. The result is bounded by the day or bucket count."""
    spec = table.spec
    existing = set(table.manifest().partitions)
    if not existing or (spec.day_column or spec.bucket_column) not in groups.columns:
        return existing if existing and not groups.isEmpty() else set()
    (partition_expr,) = spec.partitioning.values()
    partition_names = groups.selectExpr(
        f"coalesce(CAST({partition_expr} AS string), '{NULL_PARTITION}')"
    ).distinct()
    return existing & {name for (name,) in partition_names.collect()}


def stage_groups(table: Table, rows: DataFrame, groups: DataFrame) -> StagedWrite:
    """Stage `rows` to replace all rows matching the keys in `groups`. A group with no new rows becomes empty."""
    affected_partitions = _find_affected_partitions(table, groups)
    join_condition = expr(
        " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in groups.columns)
    )
    unchanged_df = (
        table.read(affected_partitions)
        .alias("old")
        .join(
            prepare_skew_join_lookup(groups).alias("new"), join_condition, "left_anti"
        )
    )
    return table.stage(
        unchanged_df.unionByName(rows.select(*table.spec.columns)), affected_partitions
    )


def replace_groups(table: Table, rows: DataFrame, groups: DataFrame) -> None:
    """Stage and publish replacement rows. If `groups` is empty, nothing is written and the version is unchanged."""
    if not groups.isEmpty():
        table.publish(stage_groups(table, rows, groups))


def upsert(table: Table, rows: DataFrame) -> None:
    """Insert rows, replacing existing rows with the same key. `rows` is evaluated more than once."""
    if not table.spec.key:
        raise ValueError(f"{table.spec.name} has no key")
    replace_groups(table, rows, rows.select(*table.spec.key))


def compact(table: Table) -> None:
    """Rewrite partitions that appends have fragmented across multiple batches."""
    if fragmented := [
        name
        for name, partition in table.manifest().partitions.items()
        if len(partition.batches) > 1
    ]:
        table.publish(table.stage(table.read(fragmented), fragmented))
