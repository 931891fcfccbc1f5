"""Parse extract lines into typed rows.

All files and all tables are parsed in one scan. Lines are joined to their file's layout and are never grouped by
file, so the size of an individual file doesn't matter. The output schema is the union of the requested tables'
columns; columns that don't belong to a line's table are null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions import csv
from ledgerhouse.functions.cells import parse_lenient, trim_to_null
from ledgerhouse.ingest.layouts import (
    FILE_KEY,
    filter_table_lines,
    detect_table_layouts,
)
from ledgerhouse.operators.projection import with_computed_once
from ledgerhouse.schemas import POSTINGS, TableSpec
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.text_files import read_landing

LINE_KEY = ["delivery_id", "table_name", "line_no"]


class ConstraintRule(NamedTuple):
    """A column constraint, with the SQL condition that is true when a parsed row violates it."""

    column: str
    name: str
    broken: str


def merge_column_types(specs: Sequence[TableSpec]) -> dict[str, str]:
    """Map the tables' loaded columns to their data types. A shared column name has the same type in every table."""
    return {
        name: data_type
        for spec in specs
        for name, data_type in spec.loaded_columns.items()
    }


def _table_name_filter(specs: Iterable[TableSpec]) -> str:
    return f"table_name IN ({', '.join(repr(spec.name) for spec in specs)})"


def constraint_rules(specs: Sequence[TableSpec]) -> Iterator[ConstraintRule]:
    for spec in specs:
        for column in spec.required:
            yield ConstraintRule(
                column, "not_null", f"{_table_name_filter([spec])} AND {column} IS NULL"
            )
        for column, max_length in spec.max_lengths.items():
            yield ConstraintRule(
                column,
                "max_length",
                f"{_table_name_filter([spec])} AND length({column}) > {max_length}",
            )


def key_column_exprs(specs: Sequence[TableSpec]) -> list[str]:
    """Return SQL for `key_date` and `key_id`, the two parts of every primary key. Both are null for keyless tables."""

    def build_key_expr(data_type: str) -> str:
        key_columns = (
            (spec, name)
            for spec in specs
            for name in spec.key
            if spec.columns[name] == data_type
        )
        table_exprs = [
            f"if({_table_name_filter([spec])}, {name}, NULL)"
            for spec, name in key_columns
        ]
        return f"coalesce({', '.join([*table_exprs, f'CAST(NULL AS {data_type})'])})"

    return [
        f"{build_key_expr('date')} AS key_date",
        f"{build_key_expr('bigint')} AS key_id",
    ]


def materialize_layouts(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Materialize the file layouts so Spark knows their size and can broadcast them if small, avoiding a shuffle."""
    return materialize(detect_table_layouts(lines, specs))


def split_lines(
    lines: DataFrame, specs: Sequence[TableSpec], layouts: DataFrame
) -> DataFrame:
    """Split the data lines of files with a complete header into named columns of unquoted values."""
    column_types = merge_column_types(specs)
    index_exprs = []
    for name in column_types:
        table_filter = _table_name_filter(
            spec for spec in specs if name in spec.loaded_columns
        )
        index_exprs.append(
            f"if({table_filter}, {csv.find_column_index(name, 'names')}, NULL) AS {name}_at"
        )
    valid_layouts = layouts.filter("size(absent) = 0").selectExpr(
        *FILE_KEY, "table_name", "delimiter", *index_exprs
    )
    data_lines = (
        filter_table_lines(lines, specs)
        .filter("line_no != 1 AND line_text != ''")
        .join(valid_layouts, FILE_KEY)
    )
    with_cells = with_computed_once(
        data_lines, f"{csv.cells('line_text', 'delimiter')} AS cells"
    )
    return with_cells.selectExpr(
        *LINE_KEY,
        "line_text",
        *(f"get(cells, {name}_at) AS {name}" for name in column_types),
    )


def parse_lines(
    lines: DataFrame, specs: Sequence[TableSpec], layouts: DataFrame
) -> DataFrame:
    """Parse data lines into typed columns, keeping each column's trimmed text as `<column>_cell`.

    Unparseable numbers become null. Lines with an unparseable date are flagged for rejection: `bad_date` holds the
    name and text of the first such column, and is null on all other lines.
    """
    column_types = merge_column_types(specs)
    date_columns = [
        name for name, data_type in column_types.items() if data_type == "date"
    ]
    parse_exprs = {
        name: f"{parse_lenient(f'{name}_cell', data_type)} AS {name}"
        for name, data_type in column_types.items()
    }
    bad_date_exprs = ", ".join(
        f"if({name} IS NULL AND {name}_cell NOT RLIKE '^(?i)null$', "
        f"struct('{name}' AS column_name, {name}_cell AS bad_value), NULL)"
        for name in date_columns
    )
    return (
        split_lines(lines, specs, layouts)
        .selectExpr(
            *LINE_KEY,
            "line_text",
            *(f"{trim_to_null(name)} AS {name}_cell" for name in column_types),
        )
        .transform(with_computed_once, *(parse_exprs[name] for name in date_columns))
        .selectExpr(
            "*",
            f"coalesce({bad_date_exprs}) AS bad_date",
            *(parse_exprs[name] for name in column_types if name not in date_columns),
        )
    )


def scan_posting_extracts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read posting files of any layout into one raw staging table by column name, without trimming or casting."""
    lines = read_landing(spark, landing_dir)
    raw_rows = split_lines(lines, [POSTINGS], materialize_layouts(lines, [POSTINGS]))
    return raw_rows.selectExpr(
        "delivery_id",
        "line_no",
        *(f"nullif({name}, '') AS {name}" for name in POSTINGS.columns),
    )
