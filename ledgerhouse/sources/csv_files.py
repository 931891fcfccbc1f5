"""Lossless CSV export and strict CSV import for any table.

The dialect is RFC 4180 in UTF-8: a header row, comma delimiters, minimal quoting, doubled quotes inside cells, and
nulls as empty cells. An empty string is written the same way as null, and is the only value that doesn't round-trip.
"""

from __future__ import annotations

import csv
import time
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.errors import ConstraintViolationError, ImportRefused
from ledgerhouse.functions.cells import parse_strict
from ledgerhouse.operators.projection import with_computed_once
from ledgerhouse.schemas import ddl
from ledgerhouse.sources.constraints import find_first_violation
from ledgerhouse.sources.folders import Folder
from ledgerhouse.sources.tables import Table

# Multiline CSV files are not splittable, so cap the size of exported files.
MAX_ROWS_PER_FILE = 2_000_000
# The file in an export directory that points to the current export's subdirectory.
POINTER_FILE = "_CURRENT"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_malformed_record"


def export_csv(rows: DataFrame, export_dir: str) -> str:
    """Export rows as CSV files, each with a header, and return the output directory.

    The files are written to a new subdirectory of `export_dir`. The `_CURRENT` pointer is updated only after the
    write completes, so consumers never see a partial export or a mix of two exports.
    """
    export_name = f"export-{time.time_ns()}"
    rows.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        lineSep="\n",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    ).csv(f"{export_dir}/{export_name}")
    Folder(rows.sparkSession, export_dir).create_file(
        POINTER_FILE, export_name.encode(), overwrite=True
    )
    return f"{export_dir}/{export_name}"


def resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return the current export's directory if `path` is an `export_csv` target, otherwise `path` itself."""
    folder = Folder(spark, path)
    if not (folder.is_folder() and folder.exists(POINTER_FILE)):
        return path
    if not (export_name := folder.read_text(POINTER_FILE)):
        raise ImportRefused(
            f"an export to {path} is being published, or stopped just then"
        )
    return f"{folder.path}/{export_name}"


def _requires_multiline(lines: DataFrame, path: str, num_columns: int) -> bool:
    """Return whether line breaks in cells make the input unsplittable. Reject malformed CSV that Spark would accept."""
    flagged_lines = lines.selectExpr(
        "_metadata.file_path",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS position",
        """(length(value) - length(replace(value, '"'))) % 2 AS open_quote""",
        r"value RLIKE r'(?s)\r.' AS inner_return",
        r"value RLIKE r'^[\x00-\x20]*\z' AS blank_line",
        "is_valid_utf8(value) AS is_utf8",
    ).filter("open_quote = 1 OR inner_return OR blank_line OR NOT is_utf8")
    quote_sum = "sum(open_quote) OVER (PARTITION BY file_path"
    error_expr = f"""CASE WHEN NOT is_utf8 THEN 'it is not UTF-8'
                     WHEN {quote_sum}) % 2 = 1 THEN 'a quote is never closed'
                     WHEN blank_line AND {quote_sum} ORDER BY position) % 2 = 0 AND {num_columns} > 1 THEN 'it has a blank line'
                END AS fault"""
    error, has_line_breaks = (
        flagged_lines.selectExpr(error_expr)
        .selectExpr("min(fault)", "count(*) > 0")
        .first()
    )
    if error:
        raise ImportRefused(f"{path} is refused: {error}")
    return has_line_breaks


def _read_cells(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read all columns as strings, named by the header. A typed read would bind by position and parse `1,5` as 15."""
    lines = spark.read.text(path, lineSep="\n")
    first_line = lines.first()
    header = first_line.value if first_line else ""
    names = next(csv.reader([header]), [])
    if not names or len(set(names)) < len(names) or not set(names) <= set(columns):
        raise ImportRefused(
            f"the header of {path} must list distinct columns of the table, but is {header!r}"
        )

    reader = spark.read.schema(
        ddl(dict.fromkeys([*names, _CORRUPT_RECORD_COLUMN], "string"))
    )
    reader = reader.options(
        **_CSV_OPTIONS,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    if _requires_multiline(lines, path, len(names)):
        # Without an explicit line separator, the reader would normalise line breaks inside cells.
        reader = reader.options(
            multiLine=True, lineSep="\r\n" if header.endswith("\r") else "\n"
        )
    return reader.csv(path)


def import_csv(path: str, table: Table, replace: bool = False) -> None:
    """Append CSV data to a table, or overwrite the table if `replace` is set.

    `path` is a file, a directory of files with the same header, or an export. Columns are matched by name, and
    those missing from the header are null. Any invalid value, record whose cell count differs from the header's, or
    constraint violation raises `ImportRefused` and leaves the table unchanged.
    """
    columns = table.spec.columns
    raw_df = _read_cells(table.spark, resolve_export_path(table.spark, path), columns)
    csv_cols = [name for name in raw_df.columns if name != _CORRUPT_RECORD_COLUMN]
    cast_exprs = [
        f"{parse_strict(f'`{name}`', data_type) if name in csv_cols else f'CAST(NULL AS {data_type})'} AS `{name}`"
        for name, data_type in columns.items()
    ]
    error_exprs = [f"concat('wrong number of cells in ', {_CORRUPT_RECORD_COLUMN})"]
    error_exprs += [
        f"if(_typed.`{name}` IS NULL, concat('bad value of {name}: ', `{name}`), NULL)"
        for name in csv_cols
    ]

    # Fail fast: the first error aborts the staged write, so nothing is published.
    parsed_df = (
        with_computed_once(raw_df, f"struct({', '.join(cast_exprs)}) AS _typed")
        .selectExpr("_typed.*", f"coalesce({', '.join(error_exprs)}) AS _fault")
        .filter("if(_fault IS NULL, true, raise_error(_fault))")
    )
    try:
        staged = table.stage(parsed_df, None if replace else ())
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ImportRefused(
            f"{path} is refused: {error.getMessageParameters()['errorMessage']}"
        ) from error
    except Py4JJavaError as error:
        if "CSVHeaderChecker" not in str(error):
            raise
        raise ImportRefused(
            f"{path} is refused: its files don't all have the same header"
        ) from error
    if rule := find_first_violation(
        table.read_staged(staged),
        table.spec,
        table.read(() if replace else staged.written),
    ):
        raise ConstraintViolationError(path, rule)
    table.publish(staged)
