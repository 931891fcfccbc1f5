"""Test approximate and ML jobs against error bounds, baselines and injected anomalies."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest

from ledgerhouse.analytics.anomalies import posting_anomaly_scores
from ledgerhouse.analytics.estimates import (
    approx_amount_quantiles,
    approx_busiest_accounts,
    approx_counterparties,
)
from ledgerhouse.analytics.forecast import (
    FORECAST_HORIZON,
    TRAINING_PERIOD,
    posting_volume_forecast,
)
from ledgerhouse.analytics.segments import account_segments
from ledgerhouse.definitions import build_definition_sql
from ledgerhouse.schemas import POSTINGS
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    account,
    assert_rows_equal,
    rows_of,
    settings,
    connect_duckdb,
    write_input_tables,
)

POSTING_LEGS_SQL = f"({build_definition_sql('posting_legs')})"
MATCHED_LEGS_SQL = f"{POSTING_LEGS_SQL} JOIN ({build_definition_sql('accounts_in_force')}) USING (account_rk, on_date)"


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_input_tables(
        tmp_path_factory.mktemp("inputs"),
        **(generate_edge_case_tables(seed=5) if request.param == "awkward" else {}),
    )


def run_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_approx_counterparty_counts_are_within_five_percent(spark, data_dir):
    periods_sql = f"SELECT *, unnest([strftime(on_date, '%Y-%m'), 'all']) AS period FROM {MATCHED_LEGS_SQL}"
    exact_counts = run_query(
        data_dir,
        f"SELECT ledger_account, period, count(*), count(DISTINCT counterparty_rk) FROM ({periods_sql}) GROUP BY ALL",
    )
    assert sorted(rows_of(approx_counterparties(spark, data_dir))) == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in sorted(exact_counts)
    ]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    credits_sql = f"""SELECT currency_rk, CAST(date_trunc('month', on_date) AS DATE), list(amount ORDER BY amount)
                  FROM {MATCHED_LEGS_SQL} WHERE side = 'credit' AND amount > 0 GROUP BY ALL"""
    groups = {
        (currency, month): amounts
        for currency, month, amounts in run_query(data_dir, credits_sql)
    }
    result = approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*group, pct) for group in groups for pct in (50, 90, 99)
    )
    for currency, month, pct, posting_count, amount in result:
        amounts = groups[currency, month]
        assert posting_count == len(amounts) and amount in amounts
        assert bisect_left(amounts, amount) <= (pct / 100 + 0.001) * posting_count + 1
        assert bisect_right(amounts, amount) >= (pct / 100 - 0.001) * posting_count - 1


def test_approx_quantiles_preserve_decimal_precision(spark, tmp_path):
    amount = "123456789012345.12345678"
    input_dir = write_input_tables(
        tmp_path,
        md_account_d=[account(1)],
        ft_posting_f=[("2018-01-01", 1, 2, amount, None)],
    )
    assert_rows_equal(
        approx_amount_quantiles(spark, input_dir).select("amount"), [(amount,)] * 3
    )


def check_busiest_accounts(spark, data_dir):
    exact_counts = {
        row[:2]: row[2]
        for row in run_query(
            data_dir,
            f"SELECT side, account_rk, count(*) FROM {POSTING_LEGS_SQL} GROUP BY ALL",
        )
    }
    total = sum(exact_counts.values()) // 2
    result = approx_busiest_accounts(spark, data_dir).collect()
    assert {key for key, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[:2] for row in result
    }
    for side, rk, approx_count, total_postings in result:
        assert total_postings == total and exact_counts[side, rk] >= 0.001 * total
        assert abs(approx_count - exact_counts[side, rk]) <= 0.001 * total


def test_busiest_accounts(spark, data_dir):
    check_busiest_accounts(spark, data_dir)


def test_busiest_accounts_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    accounts = [*range(1000, 81_000), *(rk for rk in range(60) for _ in range(5 * rk))]
    random.Random(0).shuffle(accounts)
    check_busiest_accounts(
        spark,
        write_input_tables(
            tmp_path,
            ft_posting_f=[("2018-01-01", rk, -rk, None, None) for rk in accounts],
        ),
    )


def test_forecast_error_is_at_most_ten_percent_above_weekday_mean_baseline(
    spark, data_dir
):
    leg_counts = {
        row[:2]: row[2]
        for row in run_query(
            data_dir,
            f"SELECT ledger_account, on_date, count(*) FROM {MATCHED_LEGS_SQL} GROUP BY ALL",
        )
    }
    training_ledgers = {
        ledger
        for ledger, day in leg_counts
        if TRAINING_PERIOD.first <= day <= TRAINING_PERIOD.last
    }
    result = posting_volume_forecast(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (ledger, day, leg_counts.get((ledger, day), 0))
        for ledger in training_ledgers
        for day in FORECAST_HORIZON.days
    )
    days_by_weekday = [
        [day for day in TRAINING_PERIOD.days if day.weekday() == weekday]
        for weekday in range(7)
    ]
    forecast_error = baseline_error = 0
    for ledger, on_date, actual, forecast in result:
        assert math.isfinite(forecast) and forecast >= 0
        forecast_error += abs(actual - forecast)
        baseline_error += abs(
            actual
            - np.mean(
                [
                    leg_counts.get((ledger, day), 0)
                    for day in days_by_weekday[on_date.weekday()]
                ]
            )
        )
    assert forecast_error <= 1.1 * baseline_error


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    tables = generate_edge_case_tables(seed=5)
    past_postings = [
        posting
        for posting in tables["ft_posting_f"]
        if posting[0] <= TRAINING_PERIOD.last
    ]
    input_dirs = write_input_tables(tmp_path / "all", **tables), write_input_tables(
        tmp_path / "past", **tables | {"ft_posting_f": past_postings}
    )
    with_future, without_future = (
        rows_of(posting_volume_forecast(spark, input_dir).drop("actual_legs"))
        for input_dir in input_dirs
    )
    assert with_future == without_future


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def reference_k_means(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
    for _ in range(50):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_segments_are_compact_and_deterministic(spark, data_dir):
    counts_sql = "count(*), count(*) FILTER (side = 'credit'), count(DISTINCT on_date), count(DISTINCT counterparty_rk)"
    result = sorted(rows_of(account_segments(spark, data_dir)))
    assert [row[:5] for row in result] == run_query(
        data_dir,
        f"SELECT account_rk, {counts_sql} FROM {POSTING_LEGS_SQL} GROUP BY ALL ORDER BY 1",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(rows_of(account_segments(spark, data_dir))) == result
    if result:
        _, legs, credit_legs, days, counterparties, segments = np.array(result).T
        features = np.column_stack(
            [np.log(legs), np.log(days), np.log(counterparties), credit_legs / legs]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        best_wcss = min(
            within_cluster_sum_of_squares(features, reference_k_means(features, seed))
            for seed in range(10)
        )
        assert set(segments) <= set(range(8))
        assert within_cluster_sum_of_squares(features, segments) <= max(
            0.28 * (features**2).sum(), 1.2 * best_wcss
        )


@pytest.mark.parametrize(
    ("pairs", "segments"), [([(1, 2), (2, 1)], 1), ([(1, 2), (3, 4)], 2)]
)
def test_accounts_with_identical_features_share_a_segment(
    spark, tmp_path, pairs, segments
):
    input_dir = write_input_tables(
        tmp_path, ft_posting_f=[("2018-01-01", *pair, 1, 1) for pair in pairs]
    )
    assert (
        account_segments(spark, input_dir).select("segment").distinct().count()
        == segments
    )


def test_every_posting_gets_a_finite_anomaly_score(spark, data_dir):
    scored_df = posting_anomaly_scores(spark, data_dir)
    assert_rows_equal(
        scored_df.filter("score BETWEEN -1e-9 AND 1e3").select(*POSTINGS.columns),
        run_query(data_dir, "FROM ft_posting_f"),
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark, tmp_path):
    rng = random.Random(0)
    tuesday = date(2018, 1, 9)

    def make_posting(credit_account_rk, amount):
        return (tuesday, credit_account_rk, 1, amount, amount)

    normal_postings = [
        make_posting(rk, round(scale * rng.lognormvariate(0, 0.3), 2))
        for rk, scale in ((2, 100), (3, 1e6))
        for _ in range(5000)
    ]
    anomalies = {
        make_posting(2, 1e6): "amount",
        make_posting(3, 100): "amount",
        make_posting(4, 5000): "pair",
        (tuesday, 2, 1, 100, 90): "kind",
    }
    accounts = [account(rk, ledger=f"3010{rk}") for rk in (1, 2, 3, 4)]
    scored_df = posting_anomaly_scores(
        spark,
        write_input_tables(
            tmp_path, md_account_d=accounts, ft_posting_f=[*normal_postings, *anomalies]
        ),
    )
    top_scored_df = (
        scored_df.orderBy(-scored_df.score)
        .limit(len(anomalies))
        .select(*POSTINGS.columns, "reason")
    )
    assert_rows_equal(
        top_scored_df, [(*row, reason) for row, reason in anomalies.items()]
    )
