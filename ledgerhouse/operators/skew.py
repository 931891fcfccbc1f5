"""Data skew mitigation for hot keys and large groups of duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Minimum chunk size, in copies, used when replicating a row.
MIN_CHUNK_SIZE = 1000


def prepare_skew_join_lookup(lookup: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join whose other side may be skewed.

    Spark broadcasts small lookups and uses a shuffle join for larger ones. Adaptive query execution (AQE) can then
    split skewed partitions, but only if both sides read directly from a shuffle. A lookup that was just aggregated
    by the join key is already partitioned and skips that shuffle, leaving the hot key in one task.
    Passing the lookup through a generator discards its known output partitioning.
    """
    return lookup.selectExpr("inline(array(struct(*)))")


def regroupable(joined: DataFrame, key: str) -> DataFrame:
    """Prepare the result of a join on a hot key for being grouped by that key, alone or with other columns.

    Such a grouping would reuse the join's partitions, and Spark declines to split a hot one when that costs
    another shuffle. Once it no longer sees that the key is the same, it splits, and groups partial results.
    """
    return joined.withColumn(key, expr(f"explode(array(`{key}`))"))


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str = "copy_no"
) -> DataFrame:
    """Replicate each row by the count in `count_col`, numbering the copies from 1 in the new column `index_col`.

    This reverses a group-and-count of duplicate rows. A large count is first split into about sqrt(count) chunks,
    which are shuffled, so neither array size nor task size grows linearly with the count.
    """
    chunks = (
        rows.filter(f"{count_col} > 0")
        .selectExpr(
            "*", f"greatest({MIN_CHUNK_SIZE}, ceil(sqrt({count_col}))) AS _piece_size"
        )
        .selectExpr(
            "*", f"explode(sequence(1L, {count_col}, _piece_size)) AS _piece_start"
        )
        .repartition(*rows.columns, "_piece_start")
    )
    copy_indices = (
        f"sequence(_piece_start, least(_piece_start + _piece_size - 1, {count_col}))"
    )
    return chunks.selectExpr(*rows.columns, f"explode({copy_indices}) AS {index_col}")
