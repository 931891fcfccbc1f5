"""Tests that each streaming job's output matches its SQL definition regardless of how the input arrives.

Input rows arrive in random order across three files. After the second file, the micro-batch's commit is deleted
from the checkpoint to simulate a crash just before committing, so Spark replays that batch on restart.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerhouse import cli
from ledgerhouse.marts.corrected_balances import build_corrected_balances
from ledgerhouse.marts.turnover import CORRECTED_TURNOVER_MART, build_corrected_turnover
from ledgerhouse.periods import FIRST_QUARTER, Period
from ledgerhouse.schemas import POSTINGS, POSTING_FEED, RUN_LOG
from ledgerhouse.session import with_settings
from ledgerhouse.sources.books import Books
from ledgerhouse.streaming import bursts, feed, live_marts, runner, runs
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    account,
    create_arrow_table,
    assert_matches_sql_definition,
    assert_rows_equal,
    create_books,
    write_files,
    write_input_tables,
)

TABLES = generate_edge_case_tables(seed=4)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("inputs"), **TABLES)


@pytest.fixture
def follow(spark, tmp_path, warehouse):
    def run_with_replay(spec, start_jobs, files=None):
        rows = random.Random(0).sample(TABLES[spec.name], len(TABLES[spec.name]))
        files = files or [rows[0::3], rows[1::3], rows[2::3]]
        source_dir = tmp_path / "arrivals" / f"{spec.name}.parquet"
        source_dir.mkdir(parents=True)
        for parts in ([0, 1], [2]):
            for part in parts:
                pq.write_table(
                    create_arrow_table(spec.columns, files[part]),
                    source_dir / f"{part}.parquet",
                )
            commits = [
                path
                for name in ("1", ".1.crc")
                for path in Path(warehouse.root).rglob(f"commits/{name}")
            ]
            assert bool(commits) == (parts == [2])
            for commit in commits:
                commit.unlink()
            with with_settings(spark, {runner.STATE_PARTITIONS_SETTING: "2"}):
                runner.await_all(
                    *start_jobs(
                        runner.read_stream(
                            spark, str(source_dir.parent), spec, files_per_batch=1
                        )
                    )
                )

    return run_with_replay


def test_landing_matches_sql_definition(follow, warehouse, data_dir):
    follow(POSTING_FEED, lambda stream: feed.start_landing(stream, warehouse))
    assert_matches_sql_definition(
        feed.landed_messages(warehouse).toArrow(), "stream_posting_ingest", data_dir
    )
    assert {path.name for path in Path(warehouse.root).rglob("state/0/[0-9]*")} == {
        "0",
        "1",
    }


def test_downstream_jobs_process_landed_messages_exactly_once(
    spark, warehouse, data_dir, monkeypatch
):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    with with_settings(spark, {runner.STATE_PARTITIONS_SETTING: "2"}):
        assert (
            cli.main(
                ["follow-feed", "--input", data_dir, "--warehouse", warehouse.root]
            )
            == 0
        )
    assert_matches_sql_definition(
        warehouse.table(feed.HOURLY_LATENESS).read().toArrow(),
        "stream_booking_lateness",
        data_dir,
    )
    assert_matches_sql_definition(
        bursts.read_bursts(warehouse).toArrow(), "stream_account_bursts", data_dir
    )


def test_lateness_matches_sql_definition(follow, warehouse, data_dir):
    follow(
        POSTING_FEED,
        lambda stream: [
            feed.start_lateness(runner.deduplicate_messages(stream), warehouse)
        ],
    )
    assert_matches_sql_definition(
        warehouse.table(feed.HOURLY_LATENESS).read().toArrow(),
        "stream_booking_lateness",
        data_dir,
    )


def test_bursts_match_sql_definition(follow, warehouse, data_dir):
    follow(
        POSTING_FEED,
        lambda stream: [
            bursts.start_bursts(runner.deduplicate_messages(stream), warehouse)
        ],
    )
    assert_matches_sql_definition(
        bursts.read_bursts(warehouse).toArrow(), "stream_account_bursts", data_dir
    )


def test_late_message_merges_multi_day_burst_with_next_burst(follow, warehouse):
    def make_message(index):
        return (
            index,
            datetime(2018, 4, 1) + index * timedelta(minutes=30),
            None,
            None,
            7,
            None,
            1,
        )

    midnight = 3 * 48
    files = [
        map(make_message, range(midnight)),
        map(make_message, range(midnight + 1, 250)),
        [make_message(midnight), make_message(0)],
    ]
    follow(
        POSTING_FEED,
        lambda stream: [
            bursts.start_bursts(runner.deduplicate_messages(stream), warehouse)
        ],
        files,
    )
    assert_rows_equal(
        bursts.read_bursts(warehouse),
        [(7, make_message(0)[1], make_message(249)[1], 250, 250)],
    )


def test_run_monitor_matches_sql_definition(follow, warehouse, data_dir):
    follow(RUN_LOG, lambda stream: [runs.start_run_monitor(stream, warehouse)])
    assert_matches_sql_definition(
        warehouse.table(runs.RUN_STATES).read().toArrow(),
        "stream_run_monitor",
        data_dir,
    )


def test_turnover_matches_sql_definition(spark, follow, warehouse, data_dir):
    books = Books.from_folder(spark, data_dir)
    follow(
        POSTINGS, lambda stream: [live_marts.start_turnover(stream, books, warehouse)]
    )
    assert_matches_sql_definition(
        warehouse.table(CORRECTED_TURNOVER_MART).read().toArrow(),
        "stream_account_turnover",
        data_dir,
    )


def test_live_balances_match_sql_definition(spark, follow, warehouse, data_dir):
    books = Books.from_folder(spark, data_dir)
    build_corrected_balances(books, warehouse, Period.of_day(FIRST_QUARTER.last))
    follow(
        POSTING_FEED,
        lambda stream: [
            live_marts.start_live_balances(stream, books, warehouse, FIRST_QUARTER.last)
        ],
    )
    assert_matches_sql_definition(
        warehouse.table(live_marts.LIVE_BALANCES).read().toArrow(),
        "stream_account_balances",
        data_dir,
    )


def test_streaming_turnover_requires_empty_mart_and_reprocesses_after_truncate(
    spark, warehouse, tmp_path
):
    input_dir = write_input_tables(
        tmp_path / "in",
        md_account_d=[account(1)],
        ft_posting_f=[("2018-01-09", 2, 1, 10, 10)],
    )
    books = Books.from_folder(spark, input_dir)
    postings = runner.read_stream(spark, input_dir, POSTINGS)
    build_corrected_turnover(books, warehouse, books.booking_days())
    with pytest.raises(ValueError, match="might count again"):
        live_marts.start_turnover(postings, books, warehouse)
    for _ in range(2):
        warehouse.truncate(CORRECTED_TURNOVER_MART)
        live_marts.start_turnover(postings, books, warehouse).awaitTermination()
        assert_rows_equal(
            warehouse.table(CORRECTED_TURNOVER_MART).read(),
            [("2018-01-09", 1, None, None, 10, 10)],
        )


def test_landing_fails_to_resume_without_checkpoint(spark, warehouse, data_dir):
    write_files(
        Path(warehouse.path(feed.ACCEPTED_MESSAGES)), {"_spark_metadata/0": "v1"}
    )
    with pytest.raises(ValueError, match="lost its checkpoint"):
        feed.start_landing(runner.read_stream(spark, data_dir, POSTING_FEED), warehouse)


def test_live_balances_require_closed_day_balances(spark, warehouse, data_dir):
    messages = runner.read_stream(spark, data_dir, POSTING_FEED)
    with pytest.raises(ValueError, match="not been built"):
        live_marts.start_live_balances(
            messages, create_books(spark), warehouse, FIRST_QUARTER.last
        )
