"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from ledgerhouse.analytics.turnover_reports import top_accounts_by_turnover
from ledgerhouse.ingest.quality import lost_number_cells
from ledgerhouse.marts.trial_balance import compute_corrected_form_101
from ledgerhouse.marts.turnover import compute_standard_turnover
from ledgerhouse.operators.ordering import with_running_totals
from ledgerhouse.operators.skew import regroupable
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    join_effective_version,
)
from ledgerhouse.periods import FIRST_QUARTER, OPENING_DATE
from ledgerhouse.schemas import ACCOUNTS
from ledgerhouse.sources.books import Books
from tests.support import account, get_executed_plan, create_df, settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def get_final_plan(df):
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def test_skew_join_splits_hot_account_when_dimension_is_too_large_to_broadcast(spark):
    legs_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 1, id % 500) AS account_rk", "id AS amount"
    )
    legs_df = legs_df.withColumn(
        "on_date", expr("DATE '2018-01-01' + CAST(amount % 90 AS int)")
    )
    accounts_df = create_df(spark, ACCOUNTS.columns, map(account, range(500)))
    joined_df = join_effective_version(
        legs_df, accounts_df, ACCOUNT_VERSION_COLUMNS, ["currency_rk"]
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert "skew=true" in get_final_plan(
            regroupable(joined_df, "account_rk").groupBy("account_rk").sum("amount")
        )


def test_running_totals_shuffle_once_into_balanced_partitions(spark, monkeypatch):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    df = spark.range(0, 40_000, 1, 16).selectExpr(
        "if(id % 2 = 0, NULL, hash(id)) AS value"
    )
    numbered_df = with_running_totals(
        df, [], ["isnull(value)", "value"], {"number": "1"}
    )
    tie_stats_df = numbered_df.filter("value IS NULL").selectExpr(
        "min(number)", "max(number)", "count(DISTINCT number)"
    )
    assert tuple(tie_stats_df.first()) == (20_001, 40_000, 20_000)
    # Only the range boundaries are shuffled to a single partition.
    exchanges = set(re.findall(r"Exchange (\w+)", get_executed_plan(written_dfs[-1])))
    assert exchanges - {"SinglePartition"} == {"shufflepartitionidpassthrough"}
    assert (
        max(size for _, size in written_dfs[-1].groupBy("_slice").count().collect())
        < 40_000 / 5
    )


def test_daily_turnover_pushes_date_filter_down_to_single_scan(spark, data_dir):
    plan = get_final_plan(
        compute_standard_turnover(
            Books.from_folder(spark, data_dir), [date(2018, 1, 9)]
        )
    )
    (scan,) = re.findall(r"FileScan parquet \[oper_date.*", plan)
    assert "GreaterThanOrEqual(oper_date,2018-01-09)" in scan


def test_reports_for_quarter_scan_postings_once_without_single_partition_exchange(
    spark, data_dir
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(
            compute_corrected_form_101(
                Books.from_folder(spark, data_dir), FIRST_QUARTER.months, OPENING_DATE
            )
        )
    assert plan.count("FileScan parquet [oper_date") == 1
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python", plan)


def test_top_accounts_apply_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(top_accounts_by_turnover(spark, data_dir)),
    )


def test_data_line_is_split_once_for_all_cell_checks(spark, data_dir):
    assert (
        get_final_plan(lost_number_cells(spark, data_dir)).count("split(line_text") == 1
    )
