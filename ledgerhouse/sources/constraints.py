"""Validate imports against a table's not-null, maximum length and primary key constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerhouse.operators.skew import regroupable, prepare_skew_join_lookup
from ledgerhouse.schemas import TableSpec
from ledgerhouse.sources.scratch import materialize

ACCEPTED = "accepted"
# In priority order: an import that violates several rules is rejected with the first one.
NOT_NULL, MAX_LENGTH, REPEATED_KEY, KEY_EXISTS = RULES = (
    "not_null",
    "max_length",
    "repeated_key",
    "key_exists",
)


def _validate_imports_independently(
    rows: DataFrame, spec: TableSpec, existing_df: DataFrame, id_col: str
) -> DataFrame:
    """Validate each non-empty import in isolation and return its `status` and row count (`n_rows`)."""
    row_checks = {
        NOT_NULL: [f"`{name}` IS NULL" for name in spec.required],
        MAX_LENGTH: [
            f"length(`{name}`) > {limit}" for name, limit in spec.max_lengths.items()
        ],
    }
    flags = (
        expr(f"bool_or({' OR '.join(['false', *checks])}) AS {rule}")
        for rule, checks in row_checks.items()
    )
    key_stats = rows.groupBy(id_col, *spec.key).agg(expr("count(*) AS n_rows"), *flags)
    conditions = {NOT_NULL: NOT_NULL, MAX_LENGTH: MAX_LENGTH}
    if spec.key:
        key_stats = key_stats.join(
            existing_df.selectExpr(*spec.key, "true AS is_stored"),
            list(spec.key),
            "left",
        )
        conditions |= {REPEATED_KEY: "n_rows > 1", KEY_EXISTS: "is_stored"}
    when_clauses = " ".join(
        f"WHEN bool_or({condition}) THEN '{rule}'"
        for rule, condition in conditions.items()
    )
    status = expr(f"CASE {when_clauses} ELSE '{ACCEPTED}' END AS status")
    return key_stats.groupBy(id_col).agg(status, F.sum("n_rows").alias("n_rows"))


def find_first_violation(
    rows: DataFrame, spec: TableSpec, existing_df: DataFrame
) -> str | None:
    """Return the first rule that appending `rows` to `existing_df` would violate, or None."""
    if not (spec.required or spec.max_lengths or spec.key):
        return None
    result = _validate_imports_independently(
        rows.withColumn("_import", lit(0)), spec, existing_df, "_import"
    ).first()
    return result.status if result and result.status != ACCEPTED else None


def _find_key_conflicts(
    import_keys: DataFrame, key_cols: list[str], id_col: str
) -> DataFrame:
    """Return the IDs of imports that share a key with an earlier accepted import. Rejected imports reserve no keys.

    Each iteration accepts every import that is the earliest pending one for all its keys, and rejects those that
    conflict with it. The iteration count thus depends on the longest conflict chain, not on the number of imports.
    """
    duplicate_keys = import_keys.groupBy(*key_cols).count().filter("count > 1")
    pending = materialize(
        import_keys.join(
            prepare_skew_join_lookup(duplicate_keys), key_cols, "left_semi"
        )
    )
    rejected_dfs = [pending.select(id_col).limit(0)]
    while not pending.isEmpty():
        earliest_per_key = pending.groupBy(*key_cols).agg(
            F.min(id_col).alias("earliest")
        )
        candidates = pending.join(prepare_skew_join_lookup(earliest_per_key), key_cols)
        accepted = (
            candidates.groupBy(id_col)
            .agg(F.min("earliest").alias("earliest"))
            .filter(f"earliest = {id_col}")
        )
        resolved = materialize(
            candidates.join(accepted, "earliest", "left_semi")
            .select(id_col, "earliest")
            .distinct()
        )
        rejected_dfs.append(resolved.filter(f"earliest != {id_col}").select(id_col))
        pending = materialize(pending.join(resolved, id_col, "left_anti"))
    return reduce(DataFrame.union, rejected_dfs).distinct()


def validate_imports_in_order(
    rows: DataFrame, spec: TableSpec, existing_df: DataFrame, id_col: str
) -> DataFrame:
    """Return each non-empty import's `status` and `n_rows`, as if appended to `existing_df` by ascending `id_col`."""
    statuses = materialize(
        _validate_imports_independently(rows, spec, existing_df, id_col)
    )
    if not spec.key:
        return statuses
    import_keys = rows.select(id_col, *spec.key).join(
        statuses.filter(col("status") == ACCEPTED), id_col, "left_semi"
    )
    conflicts = _find_key_conflicts(
        regroupable(import_keys, id_col), list(spec.key), id_col
    )
    results = statuses.join(
        conflicts.withColumn("refusal", lit(KEY_EXISTS)), id_col, "left"
    )
    return results.selectExpr(id_col, "coalesce(refusal, status) AS status", "n_rows")
