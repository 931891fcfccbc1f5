"""Behavioural segmentation of accounts using k-means clustering on posting activity."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerhouse.operators.legs import posting_legs
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

NUM_SEGMENTS = 8
# K-means can converge to a poor local optimum, so always run this many initializations and keep the best model.
NUM_INITIALIZATIONS = 10
MAX_ITERATIONS = 15
# Seeded sampling is reproducible only with the same partitioning, so the partition count is a parameter, not a config.
NUM_TASKS = 8

_COUNT_COLUMNS = ("legs", "credit_legs", "active_days", "counterparties")
_FEATURES = ("ln(legs)", "ln(active_days)", "ln(counterparties)", "credit_legs / legs")


def compute_account_activity(postings_df: DataFrame) -> DataFrame:
    """Count the legs, credit legs, distinct active days and distinct counterparties of each account."""
    return (
        posting_legs(postings_df)
        .groupBy("account_rk")
        .agg(
            expr("count(*) AS legs"),
            expr("count_if(is_credit) AS credit_legs"),
            expr("count(DISTINCT on_date) AS active_days"),
            expr("count(DISTINCT counterparty_rk) AS counterparties"),
        )
    )


def _standardized_feature_exprs(activity_df: DataFrame) -> list[str]:
    """Return SQL expressions that scale the non-constant features to zero mean and unit variance."""
    # Round so that floating-point noise from task completion order doesn't affect the model.
    stats_exprs = (
        f"struct(round(avg({feature}), 9), round(stddev_pop({feature}), 9))"
        for feature in _FEATURES
    )
    feature_stats = activity_df.selectExpr(*stats_exprs).first()
    return [
        f"({feature} - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev
    ]


def _fit_best_model(
    activity_df: DataFrame, features_col: Column, num_segments: int, tasks: int
) -> KMeansModel:
    training_df = (
        activity_df.repartition(tasks, "account_rk")
        .sortWithinPartitions("account_rk")
        .select(features_col)
    )
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.02)
        for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        activity_df.sparkSession,
        *(partial(estimator.fit, training_df) for estimator in estimators),
    )
    return min(models, key=lambda model: round(model.summary.trainingCost, 3))


def segment_accounts(
    activity_df: DataFrame, num_segments: int = NUM_SEGMENTS, tasks: int = NUM_TASKS
) -> DataFrame:
    """Add a `segment` column, from 0 to `num_segments - 1`, to the output of `compute_account_activity`.

    Results are reproducible for the same partition count, `tasks`. Use one task per million accounts.
    """
    activity_df = materialize(activity_df)
    feature_exprs = _standardized_feature_exprs(activity_df)
    if not feature_exprs:
        return activity_df.withColumn("segment", lit(0))
    features_col = array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias(
        "features"
    )
    model = _fit_best_model(activity_df, features_col, num_segments, tasks)
    return model.transform(activity_df.select("*", features_col)).selectExpr(
        "account_rk", *_COUNT_COLUMNS, "prediction AS segment"
    )


def account_segments(
    spark: SparkSession, data_dir: str, tasks: int = NUM_TASKS
) -> DataFrame:
    """Return the activity counts and behavioural segment of every account with at least one posting."""
    return segment_accounts(
        compute_account_activity(Books.from_folder(spark, data_dir).postings),
        tasks=tasks,
    )
