"""Profile the files in a landing folder: detect their delimiters and columns, and check that they can be loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerhouse.functions import csv
from ledgerhouse.schemas import DETAIL_TABLES, TableSpec
from ledgerhouse.sources.text_files import read_landing

FILE_KEY = ["delivery_id", "file_name"]
DELIVERY_TABLE_KEY = ["delivery_id", "table_name"]


def file_name(spec: TableSpec) -> str:
    return f"{spec.name}.csv"


def filter_table_lines(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Filter lines to the given tables' files. File names must match exactly; other files are ignored."""
    return lines.filter(col("file_name").isin([file_name(spec) for spec in specs]))


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the `delimiter` and the array of column `names` for each file that has a header."""
    return (
        lines.filter("line_no = 1")
        .selectExpr(*FILE_KEY, f"{csv.strip_byte_order_mark('line_text')} AS header")
        .filter("header != ''")
        .selectExpr("*", f"{csv.detect_delimiter('header')} AS delimiter")
        .selectExpr(
            *FILE_KEY,
            "delimiter",
            f"explode(array({csv.cells('header', 'delimiter')})) AS names",
        )
    )


def detect_table_layouts(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Parse the headers of the given tables' files, adding `table_name` and an array of missing columns, `absent`."""
    required_column_cases = " ".join(
        f"WHEN '{file_name(spec)}' THEN array{tuple(spec.loaded_columns)}"
        for spec in specs
    )
    return parse_headers(filter_table_lines(lines, specs)).selectExpr(
        "*",
        "substring_index(file_name, '.', 1) AS table_name",
        f"array_except(CASE file_name {required_column_cases} END, names) AS absent",
    )


def check_sources(
    lines: DataFrame, specs: Sequence[TableSpec], layouts: DataFrame
) -> DataFrame:
    """Return one row per delivery and table, with `load_order` and a `status` that is 'ok' if the file can be read."""
    expected_tables = ", ".join(
        f"struct('{spec.name}', {load_order}, bool_or(file_name = '{file_name(spec)}'))"
        for load_order, spec in enumerate(specs, start=1)
    )
    status_expr = """CASE WHEN NOT present THEN 'missing_file'
                     WHEN absent IS NULL THEN 'no_header'
                     WHEN size(absent) > 0 THEN 'missing_columns'
                     ELSE 'ok' END"""
    return (
        lines.groupBy("delivery_id")
        .agg(expr(f"array({expected_tables}) AS expected"))
        .selectExpr(
            "delivery_id", "inline(expected) AS (table_name, load_order, present)"
        )
        .join(layouts, DELIVERY_TABLE_KEY, "left")
        .selectExpr(
            *DELIVERY_TABLE_KEY,
            "load_order",
            f"{status_expr} AS status",
            "nullif(array_join(absent, ','), '') AS missing_columns",
        )
    )


def extract_file_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the delimiter, column names and data line count of every file, regardless of its name."""
    lines = read_landing(spark, landing_dir)
    line_counts = lines.groupBy(*FILE_KEY).agg(
        expr("count_if(line_no != 1 AND line_text != '') AS data_lines")
    )
    return line_counts.join(parse_headers(lines), FILE_KEY, "left").selectExpr(
        *FILE_KEY,
        "delimiter",
        "array_size(names) AS column_count",
        "array_join(names, ',') AS column_names",
        "data_lines",
    )


def source_contract_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check before loading that each delivery has all six files and that their headers include all required columns."""
    lines = read_landing(spark, landing_dir)
    return check_sources(
        lines, DETAIL_TABLES, detect_table_layouts(lines, DETAIL_TABLES)
    ).drop("load_order")
