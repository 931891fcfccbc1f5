"""Distributed row numbers and running totals over a whole table or over groups of any size.

A standard window processes each group in a single task. These operators range-partition the rows about evenly,
number or sum each partition independently, and add the totals of the preceding partitions as an offset. Only those
totals, one or two rows per partition, are gathered centrally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lead, lit, when

from ledgerhouse.operators.sizing import repartition_by_key, estimate_shuffle_partitions
from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.sources.scratch import materialize

# `monotonically_increasing_id` stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33
# Keys with at most this many rows are never worth splitting across partitions.
MIN_HOT_ROWS = 50_000
# Fraction of sort keys sampled to choose range boundaries. Affects partition balance only, never results.
_CUT_SAMPLE = 0.01


def with_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a consecutive global row number starting at 1. `order_by` should have few or no ties."""
    # Range boundaries are sampled, so materialize to make both reads see the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() % {1 << _POSITION_BITS} + 1 AS _position",
        )
    )
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offsets_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    return partitioned.selectExpr(
        *rows.columns, f"{offsets_sql}[_slice] + _position AS {name}"
    )


def _range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the ordered partition ID `_slice` by binary search over sampled range boundaries, and repartition by it."""
    sort_key = f"struct({', '.join(order_by)}, spark_partition_id()) AS _key"
    sample = materialize(rows.selectExpr(sort_key).sample(_CUT_SAMPLE, seed=0))
    n_partitions = estimate_shuffle_partitions(
        rows.sparkSession, sample.count() / _CUT_SAMPLE
    )
    ranges = sample.repartitionByRange(n_partitions, "_key").selectExpr(
        "_key", "spark_partition_id() AS _range"
    )
    bounds = materialize(ranges.groupBy("_range").agg(F.max("_key").alias("_cut")))
    sorted_bounds = bounds.selectExpr(
        f"slice(sort_array(collect_list(_cut)), 1, {n_partitions - 1})"
    ).scalar()

    assigned = rows.selectExpr("*", sort_key, "0 AS _slice")
    partition_id = col("_slice")
    for step in (1 << bit for bit in reversed(range((n_partitions - 1).bit_length()))):
        exceeds_bound = get(sorted_bounds, partition_id + (step - 1)) < col("_key")
        assigned = assigned.withColumn(
            "_slice", partition_id + when(exceeds_bound, step).otherwise(0)
        )
    return assigned.drop("_key").repartitionById(n_partitions, "_slice")


def _build_running_sum_columns(
    totals: Mapping[str, str], window: WindowSpec
) -> list[Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [
        F.sum(F.expr(expr)).over(cumulative_window).alias(name)
        for name, expr in totals.items()
    ]


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running sums, including the current row, within each of a few large groups or over all rows.

    `order_by` holds SQL expressions, sorted ascending with nulls first. `totals` maps each new column to the
    non-null expression to sum. Ties are ordered arbitrarily and split by source partition ID, so even a very large
    set of ties is distributed. The input is read twice and shuffled once.
    """
    window = Window.partitionBy(*group_by, "_slice").orderBy(*map(F.expr, order_by))
    ends_group = lead(lit(False), default=True).over(window)
    partitioned = _range_partition(rows, [*group_by, *order_by])
    local_sums = materialize(
        partitioned.select(
            "*",
            *_build_running_sum_columns(totals, window),
            ends_group.alias("_ends_group"),
        )
    )

    # Only a partition's first and last groups can span partitions, so at most two rows per partition are needed.
    group_key = f"struct({', '.join(['true AS everything', *group_by])})"
    subtotal = f"struct({group_key} AS _group, {', '.join(totals)})"
    preceding_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        local_sums.filter("_ends_group")
        .groupBy("_slice")
        .agg(
            F.expr(
                f"array_distinct(array(min({subtotal}), max({subtotal}))) AS outer_groups"
            )
        )
        .selectExpr("_slice", "inline(outer_groups)")
        .selectExpr(
            "_group",
            "_slice AS _into",
            *(f"sum({name}) OVER ({preceding_window}) AS _{name}" for name in totals),
        )
    )
    join_condition = F.expr(f"_slice = _into AND {group_key} <=> _group")
    # Cast the offset back to the total's type so that decimal widening does not reduce the scale of the sum.
    dtypes = dict(local_sums.dtypes)
    total_exprs = (
        f"{name} + coalesce(CAST(_{name} AS {dtypes[name]}), 0) AS {name}"
        for name in totals
    )
    return local_sums.join(broadcast(offsets), join_condition, "left").selectExpr(
        *rows.columns, *total_exprs
    )


def with_running_totals_per_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    totals: Mapping[str, str],
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add running sums per key, using `with_running_totals` for the few hot keys and a cheaper window for the rest.

    If given, `lookup` should have about one row per key and is inner-joined to the result. Joining it afterwards
    would shuffle all of a hot key's rows back into one task.
    """
    key_counts = materialize(rows.groupBy(key).count())
    (n_rows,) = key_counts.selectExpr("coalesce(sum(count), 0)").first()
    half_partition_rows = n_rows / (
        2 * estimate_shuffle_partitions(rows.sparkSession, n_rows)
    )
    # At most two keys per partition can exceed this threshold.
    hot_keys = broadcast(
        key_counts.filter(col("count") > max(half_partition_rows, MIN_HOT_ROWS))
    )
    window_sums = _build_running_sum_columns(
        totals, Window.partitionBy(key).orderBy(*map(F.expr, order_by))
    )

    def with_window_totals(df: DataFrame) -> DataFrame:
        summed = repartition_by_key(df, key, n_rows).select(*rows.columns, *window_sums)
        return (
            summed
            if lookup is None
            else summed.join(prepare_skew_join_lookup(lookup), key)
        )

    if hot_keys.isEmpty():
        return with_window_totals(rows)
    hot_totals = with_running_totals(
        rows.join(hot_keys, key, "left_semi"), [key], order_by, totals
    )
    if lookup is not None:
        hot_totals = hot_totals.join(
            broadcast(lookup.join(hot_keys, key, "left_semi")), key
        )
    return with_window_totals(rows.join(hot_keys, key, "left_anti")).unionByName(
        hot_totals
    )
