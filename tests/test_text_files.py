"""Tests for distributed listing, reading and writing of text files. The edge-case and malformed files are synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, DataFrameWriter

from ledgerhouse.sources import mounted_files
from ledgerhouse.sources.folders import Folder
from ledgerhouse.sources.text_files import EXTRACT_LINES, read_landing, write_lines
from tests.support import assert_rows_equal, create_df, rows_of, write_files

FILE_KEY_COLUMNS = ["delivery_id", "file_name"]


def test_mounted_files_round_trip_without_driver_side_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameReader, "text")
    monkeypatch.delattr(DataFrameWriter, "text")
    rows = [
        (n, name, line, "я" * (line % 3))
        for n in range(40)
        for name in ("a", "b +")
        for line in range(1, n + 2)
    ]
    write_lines(
        create_df(spark, EXTRACT_LINES.columns, rows),
        str(tmp_path / "landing"),
        FILE_KEY_COLUMNS,
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["landing"]
    assert_rows_equal(read_landing(spark, str(tmp_path / "landing")), rows)


def test_mounted_file_reader_matches_spark_text_source(spark, tmp_path, monkeypatch):
    files = {
        "1/blocks": "abc\n\n\na line over several blocks\r\nяяя\r\r\nlast",
        "1/marked": "\ufeffa\n\ufeffb\n",
        "1/only_mark": "\ufeff",
        "1/empty": "",
        "1/broken": b"a\xff\r\n\xd1\n",
        "2/parts/part-0": "",
        "2/parts/part-1": "\ufeffa\nb",
        "2/parts/part-2": "\ufeffc\n",
        "2/_hidden": "a",
        "2/.hidden": "a",
        "2/nested/file": "a",
        "stray": "a",
    }
    landing_dir = write_files(tmp_path, files)
    monkeypatch.setattr(mounted_files, "BLOCK_BYTES", 4)
    mounted_rows = rows_of(
        read_landing(spark, landing_dir).selectExpr(
            *FILE_KEY_COLUMNS, "line_no", "hex(line_text)"
        )
    )
    monkeypatch.setattr(Folder, "mounted_path", None)
    assert mounted_rows == rows_of(
        read_landing(spark, landing_dir).selectExpr(
            *FILE_KEY_COLUMNS, "line_no", "hex(line_text)"
        )
    )
    assert mounted_rows.total() == 15


def test_read_landing_decompresses_gzip_files(spark, tmp_path):
    landing_dir = write_files(
        tmp_path, {"1/a.gz": gzip.compress(b"x\ny\n"), "1/b": "z"}
    )
    assert_rows_equal(
        read_landing(spark, landing_dir),
        [(1, "a.gz", 1, "x"), (1, "a.gz", 2, "y"), (1, "b", 1, "z")],
    )


def test_write_lines_prevents_path_traversal_and_rejects_existing_output_dir(
    spark, tmp_path
):
    lines_df = create_df(spark, EXTRACT_LINES.columns, [(1, "/../a", 1, None)])
    write_lines(lines_df, str(tmp_path / "out"), FILE_KEY_COLUMNS)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_lines(lines_df, str(tmp_path / "out"), FILE_KEY_COLUMNS)
    (part_file,) = tmp_path.rglob("part-*")
    assert (part_file.parent, part_file.read_text()) == (
        tmp_path / "out/delivery_id=1/file_name=%2F..%2Fa",
        "\n",
    )
