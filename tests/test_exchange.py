"""Test CSV export and import, report files and database transfers. The malformed files are synthetic."""

import csv
import re
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter

from ledgerhouse.errors import ConstraintViolationError, ImportRefused
from ledgerhouse.exchange.consolidation import (
    CONSOLIDATED_REPORT,
    MISDATED_ROWS,
    MISSING_REPORTS,
    consolidate,
)
from ledgerhouse.exchange.report_edits import apply_edits, choose_edits, edit_and_reload
from ledgerhouse.exchange.report_import import (
    CURRENT_REPORTS,
    IMPORTED_REPORTS,
    REJECTED_REPORTS,
    append_reports,
    reload_reports,
)
from ledgerhouse.schemas import MONEY, SNAPSHOTS, TableSpec
from ledgerhouse.sources.csv_files import resolve_export_path, export_csv, import_csv
from ledgerhouse.sources.database import Database
from ledgerhouse.sources.text_files import OFFICE_LINES, REPORT_LINES, read_reports
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    rows_of,
    write_files,
    write_input_tables,
)

NOTES_SPEC = TableSpec(
    "dm", "notes", {"note": "string", "day": "date", "amount": MONEY}
)
EXISTING_NOTE = ("old", None, 1)


@pytest.fixture
def notes(spark, warehouse):
    warehouse.table(NOTES_SPEC).append(
        create_df(spark, NOTES_SPEC.columns, [EXISTING_NOTE])
    )
    return warehouse.table(NOTES_SPEC)


def test_export_uses_minimal_quoting_and_supersedes_previous_export(spark, tmp_path):
    rows = [
        (" ё\\ ", "2018-01-31", 0),
        ('a "b", c', None, "-12.5"),
        ("a\rb", None, None),
        ("", None, "1.2e-7"),
    ]
    export_csv(create_df(spark, NOTES_SPEC.columns, [EXISTING_NOTE]), str(tmp_path))
    export_csv(create_df(spark, NOTES_SPEC.columns, rows).coalesce(1), str(tmp_path))
    (csv_path,) = Path(resolve_export_path(spark, str(tmp_path))).glob("*.csv")
    expected = 'note,day,amount\n ё\\ ,2018-01-31,0E-8\n"a ""b"", c",,-12.50000000\n"a\rb",,\n,,1.2E-7\n'
    assert csv_path.read_bytes().decode() == expected


def test_import_from_export_directory_reads_only_latest_export(spark, notes, tmp_path):
    for note in ("first", "second"):
        export_csv(
            create_df(spark, NOTES_SPEC.columns, [(note, None, None)]),
            str(tmp_path / "out"),
        )
    import_csv(str(tmp_path / "out"), notes)
    assert_rows_equal(notes.read().select("note"), zip(["old", "second"]))


def test_import_enforces_table_constraints(warehouse, tmp_path):
    target_table = warehouse.empty_copy(
        replace(NOTES_SPEC, key=("note",), required=("note",), max_lengths={"note": 3})
    )
    valid_dir = write_files(tmp_path / "sound", {"a.csv": "note,amount\nold,1\n"})
    import_csv(valid_dir, target_table)
    invalid_bodies = ['"",1\nlong,1', "long,1\nold,1", "old,1\nold,2", "old,2"]
    for rule, body in zip(
        ["not_null", "max_length", "repeated_key", "key_exists"], invalid_bodies
    ):
        with pytest.raises(ConstraintViolationError, match=f"rule {rule}"):
            import_csv(
                write_files(tmp_path / rule, {"a.csv": f"note,amount\nnew,1\n{body}"}),
                target_table,
            )
    import_csv(valid_dir, target_table, replace=True)
    assert_rows_equal(target_table.read(), [EXISTING_NOTE])


def test_import_maps_columns_by_name_and_appends(notes, tmp_path):
    import_csv(
        write_files(
            tmp_path / "in", {"a.csv": 'amount,note\r\n0E-8, kept \r\n,""\r\n'}
        ),
        notes,
    )
    assert_rows_equal(
        notes.read(), [EXISTING_NOTE, (" kept ", None, 0), (None, None, None)]
    )


def test_import_handles_mixed_line_endings(notes, tmp_path):
    import_csv(
        write_files(tmp_path / "in", {"a.csv": "note\r\nx\ny\r\nz\n"}),
        notes,
        replace=True,
    )
    assert_rows_equal(notes.read().select("note"), zip("xyz"))


@pytest.mark.parametrize(
    "files",
    [
        ['note,amount\ngood,1\nbad,"1,5"\n'],
        ["note,day\nbad,31.01.2018\n"],
        ["note,amount\nshort\n"],
        ["note,amount\nlong,1,2\n"],
        ["day,amount\n2018-01-01\n"],
        ["note,amount\na,1\n\nb,2\n"],
        ['note,amount\n"two\nlines",1,2\n'],
        ['note,amount\n"two\nlines",1\n\nb,2\n'],
        ["note,amount\na,1\n\0\0\0\nb,2\n"],
        ['amount,note\n1,"unclosed\n2,b\n'],
        ["note\nё\n".encode("cp1251")],
        ["note,Amount\na,1\n"],
        ["note,note\na,b\n"],
        ["note,amount\n1,2\n", "amount,note\n1,2\n"],
        [""],
    ],
)
def test_malformed_input_rejects_entire_import_and_preserves_existing_rows(
    notes, tmp_path, files
):
    input_dir = write_files(
        tmp_path / "in",
        {f"{index}.csv": content for index, content in enumerate(files)},
    )
    with pytest.raises(ImportRefused):
        import_csv(input_dir, notes, replace=True)
    assert_rows_equal(notes.read(), [EXISTING_NOTE])


def test_report_files_are_appended_or_rejected_independently(
    spark, warehouse, tmp_path
):
    first_batch = {
        "1/1.csv": "chapter,turn_deb_rub\nА,1\n",
        "2/1.csv": "\ufeffchapter\nА\n",
        "3/1.csv": "chapter\nА\n\n",
        "4/1.csv": "",
        "2/1/1.csv": "chapter\nnested\n",
        "notes.txt": "stray",
        "5/1.csv": "chapter\nА\n".encode("cp1251"),
    }
    append_reports(
        read_reports(spark, write_files(tmp_path / "first", first_batch)), warehouse
    )
    append_reports(
        read_reports(
            spark, write_files(tmp_path / "second", {"1/2.csv": "turn_deb_rub\n2"})
        ),
        warehouse,
    )
    assert_rows_equal(
        warehouse.table(IMPORTED_REPORTS)
        .read()
        .select("revision", "chapter", "turn_deb_rub"),
        [(1, "А", 1), (2, None, 2)],
    )
    rejected_df = (
        warehouse.table(REJECTED_REPORTS)
        .read()
        .select("report_id", "reason", "first_line_no")
    )
    assert_rows_equal(
        rejected_df,
        [(2, "header", 1), (3, "cell_count", 3), (4, "header", 1), (5, "encoding", 2)],
    )


def test_invalid_revision_preserves_last_valid_report(spark, warehouse, tmp_path):
    original_files = {
        f"{report_id}/1.csv": "turn_deb_rub\n1\n2\n" for report_id in (1, 2, 3, 4)
    }
    edited_files = {
        "1/2.csv": "turn_deb_rub\n9\n",
        "2/2.csv": "turn_deb_rub\nMODIFIED_123456\n",
        "3/2.csv": "turn_deb_rub\n",
    }
    for name, files in (
        ("originals", original_files),
        ("edited", edited_files),
        ("edited", edited_files),
    ):
        reload_reports(
            read_reports(spark, write_files(tmp_path / name, files)), warehouse
        )
    current_df = (
        warehouse.table(CURRENT_REPORTS).read().select("report_id", "turn_deb_rub")
    )
    assert_rows_equal(current_df, [(1, 9), (2, 1), (2, 2), (4, 1), (4, 2)])


def test_consolidation_uses_latest_valid_filing_per_office_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    header = "from_date,to_date,turn_deb_rub\n"
    january = "2017-01-01,2017-01-31"
    february = "2017-02-01,2017-02-28"
    later_filings = {
        "1/5.csv": f"{header}{january},10\n{january},10\n",
        "1/6.csv": header,
        "2/9.csv": f"{header}{january},x\n",
    }
    earlier_filings = {
        "1/2.csv": f"{header}{january},999\n{february},7\n2017-03-01,2017-03-15,1\n",
        "2/1.csv": f"{header}{january},1\n",
    }
    for name, files in (
        ("later", later_filings),
        ("earlier", earlier_filings),
        ("earlier", earlier_filings),
    ):
        rejected_df = consolidate(
            read_reports(spark, write_files(tmp_path / name, files), OFFICE_LINES),
            warehouse,
        )
        assert rejected_df.count() == (name == "later")
    report_df = (
        warehouse.table(CONSOLIDATED_REPORT)
        .read()
        .selectExpr("month(from_date)", "turn_deb_rub", "offices")
    )
    assert_rows_equal(report_df, [(1, 21, 2), (2, 7, 1)])
    assert_rows_equal(
        warehouse.table(MISDATED_ROWS)
        .read()
        .select("office_id", "filing_no", "line_no"),
        [(1, 2, 4)],
    )
    assert_rows_equal(warehouse.table(MISSING_REPORTS).read(), [("2017-02-01", 2)])


def test_edits_are_valid_and_independent_of_row_order(spark):
    rows = generate_edge_case_tables(seed=1)["report_lines"]
    lines_df = create_df(spark, REPORT_LINES.columns, rows)
    edits_df = choose_edits(lines_df)
    assert rows_of(edits_df) == rows_of(
        choose_edits(create_df(spark, REPORT_LINES.columns, rows[::-1]).repartition(3))
    )
    assert rows_of(edits_df) != rows_of(choose_edits(lines_df, seed=43))

    expected = {row[:3]: next(csv.reader([row[3]]), []) for row in rows}
    edit_counts = Counter()
    for edit in edits_df.orderBy("line_no").collect():
        edit_counts[edit.report_id, edit.revision] += 1
        assert (
            edit.edit_no == edit_counts[edit.report_id, edit.revision]
            and edit.line_no != 1
        )
        cells = expected[edit.report_id, edit.revision, edit.line_no]
        assert cells[edit.column_no - 1] == edit.old_value
        if re.fullmatch(r" *[+-]?[\d.]+([eE]-?\d)? *", edit.old_value):
            delta = Decimal(edit.new_value) - Decimal(edit.old_value)
            assert 100 <= round(delta) <= 1000 and abs(delta - round(delta)) < Decimal(
                "1e-8"
            )
        else:
            assert re.fullmatch(r"MODIFIED_\d{6}", edit.new_value)
        cells[edit.column_no - 1] = edit.new_value
    data_line_counts = Counter(row[:2] for row in rows if row[2] != 1 and row[3])
    assert edit_counts == {
        file_key: min(3, count) for file_key, count in data_line_counts.items()
    }
    assert {
        row[:3]: next(csv.reader([row[3]]), [])
        for row in apply_edits(lines_df, edits_df).collect()
    } == expected


def test_edited_files_are_written_and_reloaded(spark, warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "1/1.csv": '"turn_deb_rub"\n' + '"0"\n' * 5,
            "2/1.csv": "from_date\n2017-01-01\n",
        },
    )
    edit_and_reload(input_dir, str(tmp_path / "edited"), warehouse)
    part_files = sorted((tmp_path / "edited/report_id=1/revision=1").glob("part-*"))
    header, *data_lines = "".join(path.read_text() for path in part_files).splitlines()
    assert (header, len(data_lines), data_lines.count('"0"')) == (
        '"turn_deb_rub"',
        5,
        2,
    )
    assert (
        warehouse.table(CURRENT_REPORTS)
        .read()
        .filter("turn_deb_rub BETWEEN 100 AND 1000")
        .count()
        == 3
    )
    assert_rows_equal(
        warehouse.table(REJECTED_REPORTS).read(), [(2, 1, "value", 2, "from_date", 1)]
    )


def test_parquet_reports_are_edited_and_written_as_text_files(warehouse, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", report_lines=[(1, 1, 1, "chapter"), (1, 1, 2, "А")]
    )
    edit_and_reload(input_dir, str(tmp_path / "edited"), warehouse)
    part_files = sorted((tmp_path / "edited/report_id=1/revision=1").glob("part-*"))
    assert re.fullmatch(
        r"chapter\nMODIFIED_\d{6}\n", "".join(path.read_text() for path in part_files)
    )


def test_many_reports_are_edited_and_reloaded_without_driver_side_file_listing(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameReader, "text")
    monkeypatch.delattr(DataFrameWriter, "text")
    input_dir = write_files(
        tmp_path / "in",
        {f"{report_id}/1.csv": "turn_deb_rub\n0\n" for report_id in range(100)},
    )
    assert (
        edit_and_reload(input_dir, str(tmp_path / "edited"), warehouse).count() == 100
    )
    assert (
        warehouse.table(CURRENT_REPORTS)
        .read()
        .filter("turn_deb_rub BETWEEN 100 AND 1000")
        .count()
        == 100
    )


def test_failed_database_write_preserves_existing_rows(spark):
    database = Database.from_session(spark)
    database.replace_table("numbers", create_df(spark, {"number": "int"}, [(1,)]))
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.replace_table(
            "numbers", create_df(spark, {"number": "bigint"}, [(2,), (2**40,)])
        )
    assert_rows_equal(database.read_table("numbers"), [(1,)])


def test_database_table_is_replaced_and_read_with_range_partitioning(spark):
    database = Database.from_session(spark)
    rows = [
        ("2017-12-31", 2**62 + i, i or None, "-999999999999999.99999999")
        for i in range(2500)
    ]
    snapshots_df = create_df(spark, SNAPSHOTS.columns, rows)
    database.replace_table("snapshots", snapshots_df.limit(3))
    database.replace_table("snapshots", snapshots_df)
    assert_rows_equal(
        database.read_table(
            "snapshots",
            "currency_rk",
            database.even_splits(snapshots_df, "currency_rk"),
        ),
        rows,
    )
