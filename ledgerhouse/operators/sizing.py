"""Partition sizing for sorts and aggregations, based on input row counts.

Adaptive query execution (AQE) never exceeds the session's partition count, and coalesces by compressed size.
Decimal rows are many times larger during a sort, and a task may run several sorts at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ledgerhouse.session import with_defaults
from ledgerhouse.sources.scratch import materialize

ROWS_PER_TASK = 500_000
# Approximate file or shuffle size of a row with a few keys and amounts.
_BYTES_PER_ROW = 32
# A task that only scans and aggregates may exceed `ROWS_PER_TASK` by this factor before a shuffle is worthwhile.
_SCAN_TOLERANCE_FACTOR = 8


class ScanSize(NamedTuple):
    """A scan's total row count and, if known, its largest partition's row count under `with_partition_sizing`."""

    n_rows: int
    fullest_task: int | None


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _fits_one_task_per_core(spark: SparkSession, n_rows: int) -> bool:
    return n_rows <= ROWS_PER_TASK * min(
        _get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )


def _count_rows_per_partition(rows: DataFrame) -> list[int]:
    return [
        n_rows for _, n_rows in rows.groupBy(spark_partition_id()).count().collect()
    ]


def estimate_partition_count(n_rows: float) -> int:
    """Return the number of partitions needed for `n_rows` rows, with a minimum of one."""
    return max(1, ceil(n_rows / ROWS_PER_TASK))


def estimate_shuffle_partitions(spark: SparkSession, n_rows: float) -> int:
    """Return the larger of the session's shuffle partition count and the count needed for `n_rows` rows."""
    return max(_get_shuffle_partitions(spark), estimate_partition_count(n_rows))


def repartition_by_key(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition up to `n_rows` rows by a non-skewed key into partitions of bounded size.

    Downstream joins and windows on the key reuse this partitioning. Input that fits in one task per core is unchanged.
    """
    spark = rows.sparkSession
    if _fits_one_task_per_core(spark, n_rows):
        return rows
    return rows.repartition(estimate_shuffle_partitions(spark, n_rows), key)


def copartition_lookup(lookup: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Co-partition a lookup that grows with the input for a join with `n_rows` rows partitioned by the same key.

    Each task then receives only its own keys. Otherwise Spark estimates the lookup's size from its compressed files
    and might broadcast a table that is many times larger in memory.
    """
    if _fits_one_task_per_core(lookup.sparkSession, n_rows):
        return lookup
    return repartition_by_key(lookup, key, n_rows).hint("merge")


def _build_partition_settings(spark: SparkSession, n_rows: int) -> dict[str, str]:
    partition_bytes = str(ROWS_PER_TASK * _BYTES_PER_ROW)
    return {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            estimate_shuffle_partitions(spark, n_rows)
        ),
    }


def with_partition_sizing(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that bounds scan and shuffle partition sizes for jobs of up to `n_rows` rows.

    Explicit session settings take precedence. This is a no-op if the rows fit in one task per core.
    """
    if _fits_one_task_per_core(spark, n_rows):
        return nullcontext()
    return with_defaults(spark, _build_partition_settings(spark, n_rows))


def measure_scan(rows: DataFrame) -> ScanSize:
    """Collect the row counts needed by `with_partition_sizing` and `split_large_scans` in a single pass."""
    spark = rows.sparkSession
    with with_defaults(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(ROWS_PER_TASK * _BYTES_PER_ROW)},
    ):
        partition_sizes = _count_rows_per_partition(rows)
    n_rows = sum(partition_sizes)
    # When `with_partition_sizing` is a no-op, the actual scan may be partitioned differently from this one.
    return ScanSize(
        n_rows, None if _fits_one_task_per_core(spark, n_rows) else max(partition_sizes)
    )


def split_large_scans(
    rows: DataFrame, keys: Sequence[str], n_rows: int, fullest_task: int | None = None
) -> DataFrame:
    """Repartition a scan of `n_rows` rows ahead of an aggregation by `keys` if any partition is oversized.

    `with_partition_sizing` cannot split a scan more finely than file row groups or session settings allow. The keys
    are salted with the source partition ID, so a hot key's rows are not all shuffled into one task.
    Finding `fullest_task`, the largest partition's row count, takes an extra pass unless it is provided.
    """
    spark = rows.sparkSession
    max_rows = _SCAN_TOLERANCE_FACTOR * ROWS_PER_TASK
    if n_rows <= max_rows:
        return rows
    if fullest_task is None:
        with with_partition_sizing(spark, n_rows):
            fullest_task = max(_count_rows_per_partition(rows), default=0)
    if fullest_task <= max_rows:
        return rows
    return rows.repartition(
        estimate_shuffle_partitions(spark, n_rows), *keys, spark_partition_id()
    )


def repartition_groups(groups: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Apply `repartition_by_key` to an aggregation of `n_rows` rows, also bounding the aggregation's own partitions.

    An aggregation uses the partition settings active at execution time, so a large one is materialized here. This is
    skipped if the settings are already in place, as for a job both planned and run within `with_partition_sizing`.
    """
    spark = groups.sparkSession
    if _fits_one_task_per_core(spark, n_rows):
        return groups
    if all(
        spark.conf.get(setting, None)
        for setting in _build_partition_settings(spark, n_rows)
    ):
        return repartition_by_key(groups, key, n_rows)
    with with_partition_sizing(spark, n_rows):
        return repartition_by_key(materialize(groups), key, n_rows)
