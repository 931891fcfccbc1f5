"""Apply reproducible random edits to report files to test whether re-import and the controls detect tampering.

Every random choice is a hash of the seed and the line's key, so it is independent of row order and partitioning,
and a retried task makes the same edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.exchange.report_import import REPORT_FILE_KEY, reload_reports
from ledgerhouse.functions import csv
from ledgerhouse.functions.cells import parse_strict
from ledgerhouse.schemas import MONEY
from ledgerhouse.sources.scratch import materialize, create_scratch_folder
from ledgerhouse.sources.text_files import read_reports, write_lines
from ledgerhouse.sources.warehouse import Warehouse

EDITS_PER_FILE = 3
SEED = 42
# Numeric cells are increased by an integer in this range; other cells are replaced with the marker plus six digits.
MIN_INCREASE, MAX_INCREASE = 100, 1000
EDIT_MARKER = "MODIFIED_"


def choose_edits(
    lines: DataFrame, edits_per_file: int = EDITS_PER_FILE, seed: int = SEED
) -> DataFrame:
    """Sample up to `edits_per_file` data lines per file and return one cell edit for each, with its `edited_line`."""

    def hash_line_key(salt: str) -> str:
        return f"xxhash64({int(seed)}L, '{salt}', report_id, revision, line_no)"

    partition_by_file = "PARTITION BY report_id, revision"
    increase = f"{MIN_INCREASE} + CAST(pmod({hash_line_key('increase')}, {MAX_INCREASE - MIN_INCREASE + 1}) AS int)"
    increased_value = f"CAST({parse_strict('old_value', MONEY)} + {increase} AS string)"
    marker = (
        f"format_string('{EDIT_MARKER}%06d', pmod({hash_line_key('marker')}, 1000000))"
    )
    edited_cells = "transform(cells, (cell, position) -> if(position + 1 = column_no, new_value, cell))"
    return (
        lines.filter("line_no != 1 AND line_text != ''")
        # Spark applies the per-file top-N limit in each task before the shuffle, so very large files stay cheap.
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_by_file} ORDER BY {hash_line_key('line')}, line_no) AS lot",
        )
        .filter(f"lot <= {int(edits_per_file)}")
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_by_file} ORDER BY line_no) AS edit_no",
            f"{csv.split_raw_cells('line_text')} AS cells",
        )
        .selectExpr(
            "*",
            f"CAST(pmod({hash_line_key('column')}, size(cells)) AS int) + 1 AS column_no",
        )
        .selectExpr(
            "*", f"{csv.unquote_cell('element_at(cells, column_no)')} AS old_value"
        )
        .selectExpr("*", f"coalesce({increased_value}, {marker}) AS new_value")
        .selectExpr(
            *REPORT_FILE_KEY,
            "edit_no",
            "line_no",
            "column_no",
            "old_value",
            "new_value",
            f"array_join({edited_cells}, ',') AS edited_line",
        )
    )


def apply_edits(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply `edits` to `lines`. All other cells are preserved verbatim, including quotes."""
    join_keys = [*REPORT_FILE_KEY, "line_no"]
    joined = lines.join(edits.select(*join_keys, "edited_line"), join_keys, "left")
    return joined.selectExpr(
        *join_keys, "coalesce(edited_line, line_text) AS line_text"
    )


def edit_and_reload(
    inbox_dir: str,
    edited_dir: str,
    warehouse: Warehouse,
    edits_per_file: int = EDITS_PER_FILE,
    seed: int = SEED,
) -> DataFrame:
    """Write edited CSV copies of an inbox's files to a new folder, reload the reports from it, and return the edits."""
    spark = warehouse.spark
    lines = read_reports(spark, inbox_dir)
    edits = materialize(choose_edits(lines, edits_per_file, seed))
    write_lines(apply_edits(lines, edits), edited_dir, REPORT_FILE_KEY)
    reload_reports(read_reports(spark, edited_dir), warehouse)
    return edits.drop("edited_line")


def perturb_report_cells(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Edit up to three cells per report file, reload the files with strict validation, and return the edits."""
    return edit_and_reload(
        inbox_dir,
        f"{create_scratch_folder(spark, 'edited')}/reports",
        Warehouse.temporary(spark),
    )
