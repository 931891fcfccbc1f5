"""Read folders of incoming CSV files as a single table of numbered lines.

A folder contains either the raw files or, if an upstream collector has packed them, one Parquet table of their
lines. Both are read into the same schema, so every job supports either format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhouse.functions.csv import BYTE_ORDER_MARK
from ledgerhouse.operators.ordering import with_running_totals
from ledgerhouse.schemas import TableSpec
from ledgerhouse.session import with_listing_parallelism, with_defaults
from ledgerhouse.sources.csv_files import resolve_export_path
from ledgerhouse.sources.folders import Folder, get_listed_files
from ledgerhouse.sources.inputs import read_input
from ledgerhouse.sources.mounted_files import (
    split_into_blocks,
    list_files,
    read_blocks,
    write_parts,
)
from ledgerhouse.sources.scratch import materialize

_LINE_COLUMNS = {"line_no": "bigint", "line_text": "string"}
EXTRACT_LINES = TableSpec(
    "landing",
    "extract_lines",
    {"delivery_id": "bigint", "file_name": "string", **_LINE_COLUMNS},
)
REPORT_LINES = TableSpec(
    "landing",
    "report_lines",
    {"report_id": "bigint", "revision": "bigint", **_LINE_COLUMNS},
)
OFFICE_LINES = TableSpec(
    "landing",
    "office_report_lines",
    {"office_id": "bigint", "filing_no": "bigint", **_LINE_COLUMNS},
)

# Default ID for a delivery or report whose files are at the top level of the folder.
SOLE_DELIVERY = SOLE_REPORT = 0

_LOGICAL_PATH_EXPR = "regexp_replace(path, '/part-[0-9][^/]*$', '')"
_IS_COMPRESSED = "path RLIKE '(?i)[.](gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$'"
_INTEGER_PATTERN = "(-?[0-9]+)"
# The default open cost limits a task to 32 files, however small they are.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


class FileLayout(NamedTuple):
    """The files to read: `pattern` matches relative paths, and `identity` maps file key columns to SQL over them."""

    pattern: str
    identity: Mapping[str, str]

    @classmethod
    def of_groups(cls, pattern: str, spec: TableSpec) -> FileLayout:
        """Build a layout that maps the pattern's two capture groups to the first two columns of `spec`."""
        column_exprs = zip(
            spec.columns.items(),
            (f"regexp_extract(file, r'{pattern}', {group})" for group in (1, 2)),
        )
        return cls(
            pattern,
            {
                name: f"try_cast({expr} AS {dtype})"
                for (name, dtype), expr in column_exprs
            },
        )


def _build_relative_path_expr(path_column: str, folder: Folder) -> str:
    """Build SQL for a file's URL-decoded path relative to `folder`. `part-*` files resolve to their parent folder."""
    depth = urlsplit(folder.uri).path.rstrip("/").count("/")
    relative_path = f"regexp_replace({path_column}, '^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}|/part-[0-9][^/]*$', '')"
    return f"url_decode(replace(substring({relative_path}, 2), '+', '%2B'))"


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each file block's offset from position to line number, and whether a leading BOM was stripped."""
    is_uncompressed = "path NOT RLIKE '[.](gz|bz2|deflate|lz4|snappy|zst)$'"
    lines_before = f"sum(lines) OVER (PARTITION BY {_LOGICAL_PATH_EXPR} ORDER BY path, block) - lines"
    return (
        lines.groupBy("path", "size", "block")
        .agg(
            F.expr("min(position) AS first_position"),
            F.expr("count(*) AS lines"),
            F.expr("sum(octet_length(value) + 1) AS bytes"),
        )
        .selectExpr(
            "path",
            "block",
            f"{lines_before} + 1 - first_position AS shift",
            # The reader strips the byte order mark (BOM), so infer it from a file size larger than the lines' bytes.
            f"block = 0 AND {is_uncompressed} AND size > sum(bytes) OVER (PARTITION BY path) AS had_mark",
        )
    )


def _detect_layout(
    file_listing: DataFrame, layouts: Sequence[FileLayout]
) -> FileLayout:
    matches = file_listing.selectExpr(
        *(f"bool_or(file RLIKE r'{layout.pattern}')" for layout in layouts)
    ).first()
    return next(
        (layout for layout, has_match in zip(layouts, matches) if has_match), layouts[0]
    )


def _read_mounted(
    files: DataFrame, root: str, key_exprs: Mapping[str, str]
) -> DataFrame:
    """Read lines by opening uncompressed files directly in tasks. Only a file's later blocks need a line offset."""
    keyed_files = files.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in key_exprs.items())
    ).dropna()
    blocks = materialize(
        split_into_blocks(keyed_files).selectExpr(
            "*", "monotonically_increasing_id() AS block"
        )
    )
    lines_expr = f"if(size(lines) = 0 AND start = 0 AND path = {_LOGICAL_PATH_EXPR}, array(X''), lines)"
    lines = materialize(
        read_blocks(blocks, root)
        .selectExpr(
            *key_exprs, "block", f"posexplode({lines_expr}) AS (position, value)"
        )
        .withColumn("value", F.expr(r"trim(TRAILING '\r' FROM CAST(value AS string))"))
    )
    lines_before = "sum(count) OVER (PARTITION BY file ORDER BY path, start) - count"
    offsets = materialize(
        blocks.join(lines.groupBy("block").count(), "block")
        .selectExpr(
            "block", f"{lines_before} AS shift", "start = 0 AS opens_later_part"
        )
        .filter("shift > 0")
    )
    has_extra_bom = (
        f"opens_later_part AND position = 0 AND startswith(value, '{BYTE_ORDER_MARK}')"
    )
    return lines.join(offsets, "block", "left").selectExpr(
        *key_exprs,
        "position + 1 + coalesce(shift, 0) AS line_no",
        f"if({has_extra_bom}, substring(value, 2), value) AS line_text",
    )


def _read_as_text(
    spark: SparkSession, folder: str, layouts: Sequence[FileLayout]
) -> DataFrame:
    """Read numbered lines from any files supported by Spark's text source."""
    with with_listing_parallelism(spark):
        root = Folder(spark, folder)
        text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    file_listing = get_listed_files(text_df).selectExpr(
        "replace(path, ':///', ':/') AS path",
        f"{_build_relative_path_expr('path', root)} AS file",
    )
    pattern, key_exprs = _detect_layout(file_listing, layouts)
    key_columns = (f"{expr} AS {name}" for name, expr in key_exprs.items())
    files = file_listing.filter(col("file").rlike(pattern)).selectExpr(
        "path", *key_columns
    )
    lines = materialize(
        text_df.filter(
            F.expr(_build_relative_path_expr("_metadata.file_path", root)).rlike(
                pattern
            )
        ).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_size AS size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value",
        )
    )
    blocks = materialize(
        files.dropna().join(_compute_block_offsets(lines), "path", "left")
    )
    bom_prefix = f"if(had_mark AND position + shift = 1, '{BYTE_ORDER_MARK}', '')"
    numbered_lines = lines.join(blocks, ["path", "block"]).selectExpr(
        *key_exprs,
        "position + shift AS line_no",
        rf"concat({bom_prefix}, trim(TRAILING '\r' FROM value)) AS line_text",
    )
    # Zero-byte files produce no rows and appear only in the file listing.
    empty_files = blocks.filter(f"block IS NULL AND path = {_LOGICAL_PATH_EXPR}")
    return materialize(
        numbered_lines.union(
            empty_files.selectExpr(*key_exprs, "1L AS line_no", "'' AS line_text")
        )
    )


def read_lines(spark: SparkSession, folder: str, *layouts: FileLayout) -> DataFrame:
    """Read a folder's UTF-8 files as `line_no` (1-based) and `line_text`. An empty file yields one empty line.

    Uses the first layout that matches any file. Files that do not match it, nested or not, are skipped.

    Large files are read in parallel blocks. Lines are numbered within each block, then offset by the line counts
    of the preceding blocks. A folder of `part-*` files is treated as one file, ordered by part name.
    """
    root = Folder(spark, folder)
    if (mounted_path := root.mounted_path) and root.is_folder():
        file_listing = materialize(
            list_files(spark, mounted_path).selectExpr(
                "*", f"substring({_LOGICAL_PATH_EXPR}, 2) AS file"
            )
        )
        pattern, key_exprs = _detect_layout(file_listing, layouts)
        files = file_listing.filter(col("file").rlike(pattern))
        if files.filter(_IS_COMPRESSED).isEmpty():
            return _read_mounted(files, mounted_path, key_exprs)
    with with_defaults(spark, _SMALL_FILE_SETTINGS):
        return _read_as_text(spark, folder, layouts)


def join_quoted_lines(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Merge lines into one row per CSV record, numbered by its first line. Quoted line breaks become line feeds.

    Per RFC 4180, a line starts a record if an even number of quotes precedes it in its file. The count is a
    running total, so even a single large file is processed in parallel.
    """
    quote_count = """length(line_text) - length(replace(line_text, '"'))"""
    quote_totals = with_running_totals(
        lines, file_keys, ["line_no"], {"quotes": quote_count}
    )
    records = with_running_totals(
        quote_totals,
        file_keys,
        ["line_no"],
        {"record": f"1 - (quotes - ({quote_count})) % 2"},
    )
    record_text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') AS line_text"
    )
    return materialize(
        records.groupBy(*file_keys, "record")
        .agg(F.min("line_no").alias("line_no"), record_text)
        .drop("record")
    )


def write_lines(lines: DataFrame, folder: str, file_keys: Sequence[str]) -> None:
    """Write numbered lines to a new folder as text. Each file becomes a subfolder of part files, in line order."""
    # File creation can cost far more than writing the data, so set the partition count to prevent AQE coalescing.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_lines = lines.repartitionByRange(
        num_partitions, *file_keys, "line_no"
    ).sortWithinPartitions(*file_keys, "line_no")
    target = Folder(lines.sparkSession, folder)
    if target.mounted_path and not target.exists():
        write_parts(sorted_lines, target.mounted_path, file_keys)
    else:
        # Spark's writer supports any storage backend and fails if the folder already exists.
        sorted_lines.select(*file_keys, "line_text").write.partitionBy(*file_keys).text(
            folder
        )


def is_packed(spark: SparkSession, folder: str, spec: TableSpec) -> bool:
    return Folder(spark, folder).exists(f"{spec.name}.parquet")


def read_landing(
    spark: SparkSession, landing_dir: str, quoted_breaks: bool = False
) -> DataFrame:
    """Read the lines of all extracts in a landing folder. Set `quoted_breaks` to allow multiline records.

    The folder contains one numbered subfolder of CSV files per delivery, the files of a single delivery, or the
    packed table `extract_lines.parquet`. Files outside a delivery or nested further below it are ignored.
    """
    if is_packed(spark, landing_dir, EXTRACT_LINES):
        return read_input(spark, landing_dir, EXTRACT_LINES)
    multi_delivery = FileLayout.of_groups(
        f"^(?:delivery_id=)?{_INTEGER_PATTERN}/(?:file_name=)?([^/]+)$", EXTRACT_LINES
    )
    single_delivery = FileLayout(
        "^[^/]+$", {"delivery_id": f"{SOLE_DELIVERY}L", "file_name": "file"}
    )
    lines = read_lines(spark, landing_dir, multi_delivery, single_delivery)
    return (
        join_quoted_lines(lines, list(single_delivery.identity))
        if quoted_breaks
        else lines
    )


def read_reports(
    spark: SparkSession, inbox_dir: str, spec: TableSpec = REPORT_LINES
) -> DataFrame:
    """Read the lines of all report files in an inbox.

    The inbox contains files named `<report id>/<revision>.csv`, one exported report, or the packed table
    `report_lines.parquet`. Other files are ignored. With `OFFICE_LINES`, the keys are office ID and filing number.
    """
    if is_packed(spark, inbox_dir, spec):
        return read_input(spark, inbox_dir, spec)
    id_column, revision_column, *_ = spec.columns
    export_path = resolve_export_path(spark, inbox_dir)
    if Folder(spark, export_path).last_match("part-*.csv"):
        lines = read_lines(
            spark,
            export_path,
            FileLayout("^$", {id_column: f"{SOLE_REPORT}L", revision_column: "1L"}),
        )
        header = lines.filter("line_no = 1").select("line_text").scalar()
        return lines.filter((col("line_no") == 1) | (col("line_text") != header))
    layout = FileLayout.of_groups(
        f"^(?:{id_column}=)?{_INTEGER_PATTERN}/(?:{revision_column}=|(?=.*csv$)){_INTEGER_PATTERN}(?:[.]csv)?$",
        spec,
    )
    return read_lines(spark, inbox_dir, layout)
