"""Validate each delivery's files to determine which can be loaded, before any table is modified."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerhouse.ingest.layouts import DELIVERY_TABLE_KEY, check_sources
from ledgerhouse.ingest.parsing import (
    LINE_KEY,
    merge_column_types,
    constraint_rules,
    key_column_exprs,
    parse_lines,
    materialize_layouts,
)
from ledgerhouse.schemas import TableSpec
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.run_log import COMPLETED, FAILED
from ledgerhouse.sources.scratch import materialize

MISSING, SKIPPED = "MISSING", "SKIPPED"
HELD_BACK = "held back by another delivery"


@dataclass(frozen=True)
class ValidatedExtracts:
    """Parsed lines and the validation outcome of each file.

    outcomes: per delivery and table, `load_order`, `status`, `rows_loaded`, `rows_rejected` and `error_message`.
    """

    lines: DataFrame
    outcomes: DataFrame

    def completed_deliveries(self, spec: TableSpec) -> DataFrame:
        return self.outcomes.filter(
            f"table_name = '{spec.name}' AND status = '{COMPLETED}'"
        ).select("delivery_id")

    def accepted_rows(self, spec: TableSpec) -> DataFrame:
        """Return the rows to load into a table, with their source delivery and line number."""
        return (
            self.lines.filter(f"table_name = '{spec.name}' AND bad_date IS NULL")
            .join(self.completed_deliveries(spec), "delivery_id", "left_semi")
            .selectExpr("delivery_id", "line_no", *spec.loaded_columns)
        )

    def newest_rows(self, spec: TableSpec) -> DataFrame:
        """Return the accepted rows, deduplicated by primary key (if any) to keep the highest `delivery_id`."""
        if not spec.key:
            return self.accepted_rows(spec)
        value_columns = ", ".join(
            name for name in spec.loaded_columns if name not in spec.key
        )
        return (
            self.accepted_rows(spec)
            .groupBy(*spec.key)
            .agg(
                expr(
                    f"max_by(struct({value_columns}, delivery_id), delivery_id) AS newest"
                )
            )
            .select(*spec.key, "newest.*")
        )


def _stage_parsed_lines(parsed: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Materialize each line's parsed values and first constraint `violation`, so that it is parsed only once."""
    when_clauses = " ".join(
        f"WHEN {rule.broken} THEN '{rule.column} breaks {rule.name}'"
        for rule in constraint_rules(specs)
    )
    violation_expr = f"""CASE WHEN NOT is_valid_utf8(line_text) THEN 'not valid UTF-8'
                         WHEN bad_date IS NOT NULL THEN NULL {when_clauses} END"""
    staged = parsed.selectExpr(
        *LINE_KEY,
        *merge_column_types(specs),
        "bad_date",
        "if(bad_date IS NULL, NULL, line_text) AS line_text",
        f"{violation_expr} AS violation",
    )
    return materialize(staged, "table_name") if len(specs) > 1 else materialize(staged)


def _summarize_files(staged: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return each file's `kept` and `rejected` line counts, and its first validation error as `fault`."""
    # Postings have no key, so partial aggregation reduces each task's lines of a file to one row before the shuffle.
    key_counts = (
        staged.selectExpr(
            *LINE_KEY,
            "bad_date IS NULL AS is_kept",
            "violation",
            *key_column_exprs(specs),
        )
        .groupBy(*DELIVERY_TABLE_KEY, "is_kept", "violation", "key_date", "key_id")
        .agg(expr("count(*) AS lines"), expr("min(line_no) AS line_no"))
    )
    duplicate_key_expr = "if(is_kept AND lines > 1, concat('key (', key_date, ', ', key_id, ') is repeated'), NULL)"
    return (
        key_counts.selectExpr(
            "*", f"coalesce(violation, {duplicate_key_expr}) AS fault"
        )
        .groupBy(*DELIVERY_TABLE_KEY)
        .agg(
            expr("sum(if(is_kept, lines, 0)) AS kept"),
            expr("sum(if(is_kept, 0, lines)) AS rejected"),
            expr(
                "min_by(concat('line ', line_no, ': ', fault), line_no) FILTER (WHERE fault IS NOT NULL) AS fault"
            ),
        )
    )


def _propagate_first_failure(outcomes: DataFrame) -> DataFrame:
    """Adjust the outcomes so that all deliveries stop at the first table that any of them cannot load."""
    stop_order = outcomes.selectExpr(
        f"coalesce(min(if(status = '{COMPLETED}', NULL, load_order)), max(load_order) + 1)"
    )
    is_skipped = f"load_order > stop AND status != '{MISSING}'"
    is_blocked = f"load_order = stop AND status = '{COMPLETED}'"
    return outcomes.withColumn("stop", stop_order.scalar()).selectExpr(
        *DELIVERY_TABLE_KEY,
        "load_order",
        f"CASE WHEN {is_skipped} THEN '{SKIPPED}' WHEN {is_blocked} THEN '{FAILED}' ELSE status END AS status",
        *(
            f"if(load_order < stop, {name}, NULL) AS {name}"
            for name in ("rows_loaded", "rows_rejected")
        ),
        f"CASE WHEN {is_skipped} THEN NULL WHEN {is_blocked} THEN '{HELD_BACK}' ELSE error_message END AS error_message",
    )


def validate_extracts(
    lines: DataFrame, specs: Sequence[TableSpec], together: bool = False
) -> ValidatedExtracts:
    """Validate each delivery's files for the given tables as if they were loaded sequentially.

    If a file is absent, it is 'MISSING' and the others are 'SKIPPED'. Otherwise the first file with an invalid header,
    a not-null or max-length violation, or a duplicate key is 'FAILED'; those before it are 'COMPLETED' and
    those after it 'SKIPPED'. Deliveries are validated independently unless `together` is set.
    """
    layouts = materialize_layouts(lines, specs)
    staged, source_checks = run_concurrently(
        lines.sparkSession,
        lambda: _stage_parsed_lines(parse_lines(lines, specs, layouts), specs),
        lambda: materialize(check_sources(lines, specs, layouts)),
    )
    error_expr = """CASE status WHEN 'missing_file' THEN 'the file is missing'
                           WHEN 'no_header' THEN 'the file has no header'
                           WHEN 'missing_columns' THEN concat('the header lacks ', missing_columns)
                           ELSE fault END"""
    delivery_window = "OVER (PARTITION BY delivery_id)"
    status_expr = f"""CASE WHEN is_missing THEN '{MISSING}'
                      WHEN bool_or(is_missing) {delivery_window} THEN '{SKIPPED}'
                      WHEN load_order > min(if(fault IS NULL, NULL, load_order)) {delivery_window} THEN '{SKIPPED}'
                      WHEN fault IS NOT NULL THEN '{FAILED}'
                      ELSE '{COMPLETED}' END"""
    outcomes = (
        source_checks.join(_summarize_files(staged, specs), DELIVERY_TABLE_KEY, "left")
        .withColumns(
            {"is_missing": expr("status = 'missing_file'"), "fault": expr(error_expr)}
        )
        .withColumn("status", expr(status_expr))
        .selectExpr(
            *DELIVERY_TABLE_KEY,
            "load_order",
            "status",
            f"if(status = '{COMPLETED}', coalesce(kept, 0), NULL) AS rows_loaded",
            f"if(status = '{COMPLETED}', coalesce(rejected, 0), NULL) AS rows_rejected",
            f"if(status IN {MISSING, FAILED}, fault, NULL) AS error_message",
        )
    )
    outcomes = materialize(outcomes)
    return ValidatedExtracts(
        staged,
        materialize(_propagate_first_failure(outcomes)) if together else outcomes,
    )
