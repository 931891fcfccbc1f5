"""Data quality reports on extracts: what a load would reject, silently convert to null or fail on."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.ingest.layouts import DELIVERY_TABLE_KEY
from ledgerhouse.ingest.parsing import (
    LINE_KEY,
    merge_column_types,
    constraint_rules,
    key_column_exprs,
    parse_lines,
    materialize_layouts,
)
from ledgerhouse.operators.projection import with_computed_once
from ledgerhouse.schemas import DETAIL_TABLES, TableSpec
from ledgerhouse.sources.text_files import read_landing
from ledgerhouse.sources.warehouse import Warehouse

REJECTED_LINES = TableSpec(
    "logs",
    "rejected_lines",
    {
        "delivery_id": "bigint",
        "table_name": "string",
        "line_no": "bigint",
        "column_name": "string",
        "bad_value": "string",
        "line_text": "string",
    },
    bucket_column="delivery_id",
)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected for an unparseable date, with the offending column and value."""
    return parsed.filter("bad_date IS NOT NULL").select(
        *LINE_KEY, "bad_date.*", "line_text"
    )


def _read_parsed_lines(
    spark: SparkSession, landing_dir: str, specs: Sequence[TableSpec]
) -> DataFrame:
    lines = read_landing(spark, landing_dir)
    return parse_lines(lines, specs, materialize_layouts(lines, specs))


def _run_quality_checks(
    spark: SparkSession, landing_dir: str, checks: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return one row per violation on non-rejected lines. Each check is a (SQL condition, output columns) pair."""
    check_exprs = ", ".join(
        f"if({condition}, struct({columns}), NULL)" for condition, columns in checks
    )
    accepted_lines = _read_parsed_lines(spark, landing_dir, DETAIL_TABLES).filter(
        "bad_date IS NULL"
    )
    return accepted_lines.selectExpr(
        *LINE_KEY, f"inline(array_compact(array({check_exprs})))"
    )


def rejected_extract_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the lines that a load would reject to the quarantine table, and read it back."""
    quarantine = Warehouse.temporary(spark).table(REJECTED_LINES)
    quarantine.replace_all(
        rejected_lines(_read_parsed_lines(spark, landing_dir, DETAIL_TABLES))
    )
    return quarantine.read()


def lost_number_cells(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report non-blank IDs and amounts that are parsed as null."""
    checks = (
        (
            f"{name}_cell IS NOT NULL AND {name} IS NULL",
            f"'{name}' AS column_name, {name}_cell AS lost_value",
        )
        for name, data_type in merge_column_types(DETAIL_TABLES).items()
        if data_type not in ("date", "string")
    )
    return _run_quality_checks(spark, landing_dir, checks)


def extract_constraint_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count not-null and max-length violations per file, column and rule, with the first offending line number."""
    checks = (
        (rule.broken, f"'{rule.column}' AS column_name, '{rule.name}' AS rule")
        for rule in constraint_rules(DETAIL_TABLES)
    )
    return (
        _run_quality_checks(spark, landing_dir, checks)
        .groupBy(*DELIVERY_TABLE_KEY, "column_name", "rule")
        .agg(expr("count(*) AS violations"), expr("min(line_no) AS first_line_no"))
    )


def extract_duplicate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report duplicate primary keys within each file, compared after type conversion."""
    keyed_specs = [spec for spec in DETAIL_TABLES if spec.key]
    return (
        with_computed_once(
            _read_parsed_lines(spark, landing_dir, keyed_specs),
            *key_column_exprs(keyed_specs),
        )
        .filter("bad_date IS NULL AND key_date IS NOT NULL AND key_id IS NOT NULL")
        .groupBy(*DELIVERY_TABLE_KEY, "key_date", "key_id")
        .agg(
            expr("count(*) AS copies"),
            expr("min(line_no) AS first_line_no"),
            expr("max(line_no) AS last_line_no"),
        )
        .filter("copies > 1")
    )
