"""Tests for warehouse tables, the run log and scratch storage."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from ledgerhouse.schemas import TableSpec
from ledgerhouse.session import with_settings
from ledgerhouse.sources.run_log import LogEntry, utc_now
from ledgerhouse.sources.scratch import CHECKPOINT_SETTING, materialize
from ledgerhouse.sources.updates import compact, replace_groups, upsert
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming import runner
from tests.support import assert_rows_equal, get_executed_plan, create_df

SPEC = TableSpec(
    "dm",
    "notes",
    {"day": "date", "owner": "bigint", "note": "string"},
    key=("day", "owner"),
    day_column="day",
)
MONDAY, TUESDAY, WEDNESDAY = (date(2018, 1, day) for day in (1, 2, 3))
EXISTING_ROWS = [(MONDAY, 1, "a"), (MONDAY, 2, "b"), (TUESDAY, 1, "c")]


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, SPEC.columns, records)


@pytest.fixture
def table(warehouse, rows):
    warehouse.table(SPEC).replace_all(rows(*EXISTING_ROWS))
    return warehouse.table(SPEC)


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.table(SPEC).read().dtypes == list(SPEC.columns.items())
    assert_rows_equal(warehouse.table(SPEC).read(), [])


def test_schema_is_enforced_after_truncate(warehouse, table):
    table.truncate()
    with pytest.raises(ValueError, match="other columns"):
        warehouse.table(replace(SPEC, columns={"day": "date"})).read()


def test_replace_days_preserves_other_partitions_and_can_clear_a_partition(table, rows):
    unaffected_files = table.read([MONDAY]).inputFiles()
    table.replace_days(rows((WEDNESDAY, 1, "new")), [TUESDAY, WEDNESDAY])
    assert_rows_equal(table.read(), [*EXISTING_ROWS[:2], (WEDNESDAY, 1, "new")])
    assert table.read([MONDAY]).inputFiles() == unaffected_files


def test_replace_days_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="2018-01-01"):
        table.replace_days(rows((MONDAY, 9, "stray")), [TUESDAY])
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_failed_write_preserves_existing_rows(table):
    with pytest.raises(PySparkException):
        table.replace_days(
            table.read([MONDAY]).selectExpr(
                "day", "owner", "raise_error('lost') AS note"
            ),
            [MONDAY],
        )
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_job_can_overwrite_its_source_table(table):
    snapshot_df = table.read()
    table.replace_all(snapshot_df.selectExpr("day", "owner", "upper(note) AS note"))
    assert_rows_equal(
        table.read(), [(day, owner, note.upper()) for day, owner, note in EXISTING_ROWS]
    )
    assert_rows_equal(snapshot_df, EXISTING_ROWS)


def test_replace_groups_spans_all_partitions_and_can_delete_a_group(spark, table, rows):
    replace_groups(
        table,
        rows((WEDNESDAY, 1, "new")),
        create_df(spark, {"owner": "bigint"}, [(1,)]),
    )
    assert_rows_equal(table.read(), [(MONDAY, 2, "b"), (WEDNESDAY, 1, "new")])
    assert_rows_equal(table.read([TUESDAY]), [])
    replace_groups(table, rows(), create_df(spark, {"owner": "bigint"}, [(2,)]))
    assert_rows_equal(table.read(), [(WEDNESDAY, 1, "new")])
    assert_rows_equal(table.read([date(2019, 1, 1)]), [])


@pytest.mark.parametrize("day_column", ["day", None])
def test_upserts_merge_by_key_and_survive_compaction(warehouse, rows, day_column):
    table = warehouse.table(replace(SPEC, day_column=day_column))
    table.append(rows(*EXISTING_ROWS))
    upsert(table, rows((MONDAY, 1, "first"), (WEDNESDAY, None, "null key")))
    upsert(table, rows((MONDAY, 1, None), (WEDNESDAY, None, "again")))
    expected = [(MONDAY, 1, None), *EXISTING_ROWS[1:], (WEDNESDAY, None, "again")]
    assert_rows_equal(table.read(), expected)
    compact(table)
    assert_rows_equal(table.read(), expected)
    unused_paths = table.unused_paths()
    assert unused_paths and not any(
        path in file for path in unused_paths for file in table.read().inputFiles()
    )


def test_rows_with_null_partition_value_are_preserved(table, rows):
    for owner in (8, 9):
        table.append(rows((None, owner, "undated")))
    compact(table)
    assert_rows_equal(
        table.read(), [*EXISTING_ROWS, (None, 8, "undated"), (None, 9, "undated")]
    )


def test_count_by_day_includes_duplicates_and_nulls_across_write_modes(
    spark, warehouse, table, rows
):
    days = [MONDAY, TUESDAY, WEDNESDAY]
    assert table.count_by_day(days) == {MONDAY: 2, TUESDAY: 1, WEDNESDAY: 0}
    table.append(rows(EXISTING_ROWS[0], (WEDNESDAY, None, None), (None, 1, "undated")))
    assert table.count_by_day(days) == {MONDAY: 3, TUESDAY: 1, WEDNESDAY: 1}
    reopened_table = Warehouse(spark, warehouse.root).table(SPEC)
    reopened_table.replace_days(rows(*[(WEDNESDAY, 1, "")] * 4), [TUESDAY, WEDNESDAY])
    assert (
        table.count_by_day(days)
        == reopened_table.count_by_day(days)
        == {MONDAY: 3, TUESDAY: 0, WEDNESDAY: 4}
    )
    table.truncate()
    assert table.count_by_day(days) == dict.fromkeys(days, 0)


def test_count_by_day_counts_multi_split_file_once_and_preserves_session_conf(
    spark, warehouse
):
    table = warehouse.table(SPEC)
    with with_settings(
        spark,
        {"parquet.block.size": "4096", "spark.sql.files.maxPartitionBytes": "4096"},
    ):
        table.append(
            spark.range(5000).selectExpr(
                f"DATE '{MONDAY}' AS day", "id AS owner", "string(id) AS note"
            )
        )
        original_conf = spark.conf.getAll
        assert table.count_by_day([MONDAY]) == {MONDAY: 5000}
        assert spark.conf.getAll == original_conf


def test_retried_micro_batch_is_noop_even_after_compaction(table, rows):
    runner.upsert(table, rows((MONDAY, 1, "once")), token="7")
    table.append(rows((MONDAY, 3, "d")))
    compact(table)
    runner.upsert(table, rows((MONDAY, 1, "twice")), token="7")
    assert_rows_equal(
        table.read(), [(MONDAY, 1, "once"), (MONDAY, 3, "d"), *EXISTING_ROWS[1:]]
    )


def test_replace_groups_rewrites_only_affected_bucket_without_merge_on_read(
    spark, warehouse, rows
):
    table = warehouse.table(replace(SPEC, day_column=None, bucket_column="owner"))
    table.append(rows(*EXISTING_ROWS))
    unaffected_files = table.read(["2"]).inputFiles()
    for note in "xyz":
        replace_groups(
            table,
            rows((MONDAY, 1, note)),
            create_df(spark, {"owner": "bigint"}, [(1,)]),
        )
    assert_rows_equal(table.read(), [(MONDAY, 1, "z"), (MONDAY, 2, "b")])
    assert (
        len(table.read().inputFiles()) == 2
        and table.read(["2"]).inputFiles() == unaffected_files
    )
    assert "Join" not in get_executed_plan(table.read())
    assert sum("/rows/" in path for path in table.unused_paths()) == 3


def test_second_concurrent_commit_fails(spark, warehouse, table, rows, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_with_concurrent_commit(writer, path):
        original_write(writer, path)
        Warehouse(spark, warehouse.root).table(SPEC).truncate()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(rows((MONDAY, 9, "late")))
    assert_rows_equal(table.read(), [])


def test_writes_never_delete_files(warehouse, table, rows):
    original_paths = set(Path(warehouse.root).rglob("*"))
    table.replace_days(rows(), [MONDAY])
    table.replace_all(rows())
    table.truncate()
    assert original_paths <= set(Path(warehouse.root).rglob("*"))


def test_truncate_appends_one_log_row(warehouse, table):
    warehouse.log.append([LogEntry("EARLIER", utc_now(), None, "STARTED")])
    warehouse.truncate(SPEC)
    assert_rows_equal(table.read(), [])
    assert_rows_equal(
        warehouse.log.numbered().select(
            "log_id", "process_name", "status", "rows_processed"
        ),
        [(1, "EARLIER", "STARTED", None), (2, "TRUNCATE NOTES", "COMPLETED", None)],
    )


def test_log_entries_preserve_timestamps_and_special_characters(warehouse):
    dst_gap_time = datetime(2018, 3, 11, 2, 30, 0, 1)
    message = 'it\'s "${odd}"\\\nё'
    warehouse.log.append(
        [LogEntry("STEP", dst_gap_time, None, "FAILED", 2**40, message, MONDAY)]
    )
    assert_rows_equal(
        warehouse.log.read(),
        [("STEP", dst_gap_time, None, "FAILED", 2**40, message, MONDAY, None)],
    )


def test_failed_step_is_logged_with_error_message(warehouse):
    with pytest.raises(KeyError), warehouse.log.watching("STEP"):
        raise KeyError("lost")
    assert_rows_equal(
        warehouse.log.read().select("process_name", "status", "error_message"),
        [("STEP", "FAILED", "'lost'")],
    )


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows(*EXISTING_ROWS)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
