"""Steps that sort get more tasks as their input grows, however few shuffle partitions the session has."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from ledgerhouse.analytics.balance_reports import (
    daily_trial_balance,
    negative_balance_spells,
)
from ledgerhouse.analytics.statements import account_statements
from ledgerhouse.controls.reconciliation import turnover_mart_reconciliation
from ledgerhouse.controls.trial_balance_checks import (
    form_101_control_check,
    form_101_misstatement,
)
from ledgerhouse.marts.corrected_balances import compute_closing_intervals
from ledgerhouse.marts.trial_balance import form_101, form_101_corrected
from ledgerhouse.marts.turnover import account_turnover_corrected, account_turnover_mart
from ledgerhouse.operators import ordering, sizing
from ledgerhouse.periods import FIRST_QUARTER
from ledgerhouse.schemas import BALANCE_MART, TURNOVER_MART
from ledgerhouse.sources.books import Books
from tests.support import (
    account,
    assert_matches_sql_definition,
    get_executed_plan,
    rows_of,
    settings,
    write_input_tables,
)

ROWS_PER_TASK = 1000
SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
DAILY_TURNOVER_COLUMNS = {"on_date", "account_rk", "credit_amount", "debet_amount"}


@pytest.fixture
def bank(tmp_path):
    """300 accounts with postings on 20 days, half of them against account 0."""
    days = FIRST_QUARTER.days[:80:4]
    accounts = range(300)
    postings = [
        (day, rk, rk % 2 * (rk - 1), f"{rk}.005", f"{day.day}.5")
        for day in days
        for rk in accounts
    ]
    versions = [
        account(
            rk, ledger=f"3010{rk % 3}", end="2018-12-31" if rk % 7 else "2018-01-20"
        )
        for rk in accounts
    ]
    snapshots = [("2017-12-31", rk, 1, rk) for rk in accounts]
    return write_input_tables(
        tmp_path / "bank",
        ft_posting_f=postings,
        md_account_d=versions,
        ft_balance_f=snapshots,
    )


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def account_tasks(spark, bank, small_tasks, monkeypatch, capsys):
    """Runs a job, holds it to its definition, and gives the most tasks over which it spread the accounts."""
    write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        write(writer, path)

    def run(job):
        result = job(spark, bank)
        result.explain()
        assert_matches_sql_definition(result.toArrow(), job.__name__, bank)
        return max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(account_rk#\w+, (\d+)\)",
                    capsys.readouterr().out,
                ),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return run


@pytest.fixture
def written_by_task(spark, bank, small_tasks, monkeypatch):
    """Runs a job, holds it to its definition, and gives each task's rows for every write of some columns."""
    writes, write = [], DataFrameWriter.parquet

    def write_and_count(writer, path):
        write(writer, path)
        by_task = Counter()
        for file in Path(path.removeprefix("file:")).rglob("part-*"):
            by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
        writes.append((set(writer._df.columns), list(by_task.values())))

    def run(job, columns):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
        ):
            before = spark.conf.getAll
            assert_matches_sql_definition(
                job(spark, bank).toArrow(), job.__name__, bank
            )
            assert all(
                spark.conf.get(key, None) == before.get(key) for key in SIZE_SETTINGS
            )
        return [sizes for written, sizes in writes if written == columns]

    for key in SIZE_SETTINGS:
        spark.conf.unset(key)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return run


def max_partition_rows(rows):
    return max(rows_of(rows.select(spark_partition_id())).values())


def test_accounts_are_closed_in_tasks_of_bounded_size(spark, bank, small_tasks):
    assert (
        max_partition_rows(
            compute_closing_intervals(Books.from_folder(spark, bank), FIRST_QUARTER)
        )
        <= ROWS_PER_TASK
    )


def test_a_hot_statement_stays_in_tasks_of_bounded_size(
    spark, bank, small_tasks, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(ordering, "_CUT_SAMPLE", 1.0)
    statements = account_statements(spark, bank)
    assert max_partition_rows(statements) <= 1.5 * ROWS_PER_TASK
    assert_matches_sql_definition(statements.toArrow(), "account_statements", bank)


def test_the_corrected_report_takes_tasks_in_step_with_its_postings(account_tasks):
    assert account_tasks(form_101_corrected) >= 12


def test_the_daily_trial_balance_takes_tasks_in_step_with_its_postings(account_tasks):
    assert account_tasks(daily_trial_balance) >= 12


def test_the_control_check_takes_tasks_in_step_with_its_postings(account_tasks):
    assert account_tasks(form_101_control_check) >= 12


def test_the_misstatement_of_one_month_takes_tasks_in_step_with_its_postings(
    account_tasks,
):
    assert account_tasks(form_101_misstatement) >= 5


def test_the_search_for_negative_spells_takes_tasks_in_step_with_its_postings(
    account_tasks,
):
    assert account_tasks(negative_balance_spells) >= 12


def test_the_corrected_report_sums_its_legs_in_tasks_of_bounded_size(written_by_task):
    (sums,) = written_by_task(form_101_corrected, DAILY_TURNOVER_COLUMNS)
    assert max(sums) <= 2 * ROWS_PER_TASK


def test_the_daily_trial_balance_sums_its_legs_in_tasks_of_bounded_size(
    written_by_task,
):
    (sums,) = written_by_task(daily_trial_balance, DAILY_TURNOVER_COLUMNS)
    assert max(sums) <= 2 * ROWS_PER_TASK


def test_the_control_check_sums_the_legs_of_all_its_parts_in_tasks_of_bounded_size(
    written_by_task,
):
    report, moves, roundings = written_by_task(
        form_101_control_check, DAILY_TURNOVER_COLUMNS
    )
    assert max(report + moves + roundings) <= 2 * ROWS_PER_TASK


def test_idle_days_are_filled_in_and_written_by_tasks_of_bounded_size(written_by_task):
    _seed, balances = written_by_task(form_101, set(BALANCE_MART.columns))
    assert max(balances) <= ROWS_PER_TASK


def test_the_misstatement_builds_standard_turnover_in_more_tasks_than_the_session_has(
    written_by_task,
):
    (turnover,) = written_by_task(form_101_misstatement, set(TURNOVER_MART.columns))
    assert len(turnover) > 2


def test_the_search_for_negative_spells_sums_its_legs_in_tasks_of_bounded_size(
    written_by_task,
):
    (sums,) = written_by_task(negative_balance_spells, DAILY_TURNOVER_COLUMNS)
    assert max(sums) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "job",
    [
        daily_trial_balance,
        account_turnover_corrected,
        account_turnover_mart,
        turnover_mart_reconciliation,
    ],
)
def test_postings_in_one_large_row_group_are_summed_in_tasks_of_bounded_size(
    spark, bank, small_tasks, monkeypatch, job
):
    frame_type = type(spark.range(0))
    summed, group_by = [], frame_type.groupBy

    def record(rows, *keys):
        if "is_credit" in rows.columns and list(map(str, keys)) == [
            "on_date",
            "account_rk",
        ]:
            summed.append(rows)
        return group_by(rows, *keys)

    monkeypatch.setattr(frame_type, "groupBy", record)
    assert_matches_sql_definition(job(spark, bank).toArrow(), job.__name__, bank)
    (legs,) = summed
    assert max_partition_rows(legs) <= 2 * ROWS_PER_TASK


def test_splitting_large_scans_does_not_gather_a_hot_group(spark, small_tasks):
    rows = spark.range(0, 80_000, 1, 8).selectExpr("if(id % 2 = 0, NULL, id) AS key")
    split = sizing.split_large_scans(rows, ["key"], 80_000)
    assert max_partition_rows(split) < max_partition_rows(rows)
    assert rows_of(split) == rows_of(rows)


def test_scans_in_small_tasks_are_not_shuffled(spark, small_tasks):
    rows = spark.range(0, 80_000, 1, 40)
    assert sizing.split_large_scans(rows, ["id"], 80_000) is rows


def test_the_search_for_negative_spells_gives_each_task_only_its_own_accounts(
    spark, bank, small_tasks
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        spells = negative_balance_spells(spark, bank)
        plan = get_executed_plan(spells).split("== Initial Plan ==")[0]
    assert re.findall(r"(\w+Join) .*\[_entity#", plan) == ["SortMergeJoin"]
    assert (
        min(
            map(
                int,
                re.findall(
                    r"hashpartitioning\((?:account_rk|_entity)#\w+, (\d+)\)", plan
                ),
            )
        )
        >= 12
    )
    assert_matches_sql_definition(spells.toArrow(), "negative_balance_spells", bank)
