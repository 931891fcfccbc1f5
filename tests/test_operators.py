"""Tests that compare the core operators with brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, spark_partition_id

from ledgerhouse.operators.currency import get_daily_rates, with_rate
from ledgerhouse.operators.ordering import (
    with_row_number,
    with_running_totals,
    with_running_totals_per_key,
)
from ledgerhouse.operators.rounding import with_rounded_balances
from ledgerhouse.operators.skew import repeat_rows
from ledgerhouse.operators.versions import VersionColumns, join_effective_version
from ledgerhouse.periods import Period
from ledgerhouse.schemas import MONEY, RATES
from tests.support import assert_rows_equal, create_df, settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable AQE coalescing, which would merge these small inputs into one partition and hide boundary bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_rounded_balances_match_iterative_daily_rounding(spark):
    rng = random.Random(7)
    amounts = [
        Decimal(text)
        for text in "0 0.005 -0.005 0.004 -0.006 0.015 -0.015 0.00499999 99999999999.995".split()
    ]
    movements, expected = [], []
    for account in range(200):
        opening = rng.choice([None, *amounts])
        balance = opening or 0
        for day in Period(date(2018, 1, 1), date(2018, 1, 30)).days:
            movement = rng.choice(amounts[:-1])
            closing = (balance + movement).quantize(Decimal("0.01"), ROUND_HALF_UP)
            movements.append(
                (account, day, opening, movement, opening and -opening, -movement)
            )
            expected.append((account, day, balance, closing, -balance, -closing))
            opening, balance = None, closing
    columns = {"account": "int", "on_date": "date"}
    columns |= dict.fromkeys(["opening", "move", "opening_rub", "move_rub"], MONEY)
    result = with_rounded_balances(create_df(spark, columns, movements), ["account"])
    assert_rows_equal(
        result.select(
            "account", "on_date", "previous", "closing", "previous_rub", "closing_rub"
        ),
        expected,
    )


@pytest.mark.parametrize("days_are_known", [False, True])
def test_join_effective_version_selects_valid_version_with_latest_start(
    spark, days_are_known
):
    rng = random.Random(3)
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(20)]
    versions = [
        (entity, start, rng.choice([None, date.max, *days]), rng.randrange(10**6))
        for entity in range(60)
        for start in rng.sample(days, rng.randrange(7))
    ]
    fact_days = days[6:14] if days_are_known else days
    facts = [(entity, day) for entity in range(60) for day in fact_days]

    def get_effective_value(entity, day):
        valid_versions = [
            (start, value)
            for key, start, end, value in versions
            if key == entity and start <= day <= (end or day)
        ]
        return max(valid_versions)[1] if valid_versions else None

    joined_df = join_effective_version(
        create_df(spark, {"entity": "int", "day": "date"}, facts),
        create_df(
            spark,
            {"entity": "int", "since": "date", "until": "date", "value": "int"},
            versions,
        ),
        VersionColumns("entity", "since", "until"),
        ["value"],
        day="day",
        days=fact_days if days_are_known else (),
        how="left",
    )
    assert_rows_equal(
        joined_df.drop("valid_to"),
        [(*fact, get_effective_value(*fact)) for fact in facts],
    )


def test_missing_rate_defaults_to_one_instead_of_older_or_expired_rate(spark):
    rates = [
        ("2018-01-02", "2018-01-05", 2, "10", None),
        ("2018-01-03", "2018-01-03", 2, "20", None),
        ("2018-01-04", "2018-01-04", 2, None, None),
        ("2018-01-07", None, 2, "30", None),
    ]
    days = Period(date(2018, 1, 1), date(2018, 1, 7)).days + [date.max]
    facts_df = create_df(
        spark, {"on_date": "date", "currency_rk": "bigint"}, [(day, 2) for day in days]
    )
    result = with_rate(
        facts_df, get_daily_rates(create_df(spark, RATES.columns, rates), days)
    )
    assert_rows_equal(
        result,
        [
            (day, 2, rate, rate == 1)
            for day, rate in zip(days, [1, 10, 20, 1, 10, 1, 30, 30])
        ],
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10**6), 5000)
    result = with_row_number(
        create_df(spark, {"value": "int"}, zip(values)), [desc("value")], "number"
    )
    assert_rows_equal(
        result,
        [
            (value, number)
            for number, value in enumerate(sorted(values, reverse=True), start=1)
        ],
    )


def test_running_totals_span_partitions_with_hot_keys_ties_and_nulls(
    spark, monkeypatch
):
    rng = random.Random(2)
    names = [None, *"abcdefghijklmnopqrstuvwxyz", *["hot"] * 20, *["warm"] * 8]
    rows = [
        (rng.choice(names), rng.choice([5, rng.randrange(-50, 50)]))
        for _ in range(6000)
    ]
    counts = defaultdict(int)
    sums = defaultdict(int)
    expected = []
    for group, value in sorted(rows, key=lambda row: row[1]):
        counts[group] += 1
        sums[group] += value
        expected.append((group, value, counts[group], sums[group]))

    df = create_df(spark, {"name": "string", "value": "int"}, rows)
    total_exprs = {"number": "1", "total": "value"}
    assert_rows_equal(
        with_running_totals(df, ["name"], ["value"], total_exprs), expected
    )
    assert_rows_equal(
        with_running_totals_per_key(df, "name", ["value"], total_exprs), expected
    )
    monkeypatch.setattr("ledgerhouse.operators.ordering.MIN_HOT_ROWS", 0)
    assert_rows_equal(
        with_running_totals_per_key(df, "name", ["value"], total_exprs), expected
    )


def test_repeat_rows_generates_all_copies_across_multiple_partitions(spark):
    counts_df = create_df(
        spark,
        {"name": "string", "copies": "bigint"},
        [("none", 0), ("one", 1), ("many", 2_000_001)],
    )
    repeated_df = repeat_rows(counts_df, "copies").withColumn(
        "task", spark_partition_id()
    )
    summary_df = repeated_df.groupBy("name").agg(
        count("*"), F.sum("copy_no"), expr("min(task) < max(task)")
    )
    assert_rows_equal(
        summary_df,
        [("one", 1, 1, False), ("many", 2_000_001, 2_000_001 * 1_000_001, True)],
    )
