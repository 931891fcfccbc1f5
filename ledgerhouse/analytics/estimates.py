"""Approximate aggregations using mergeable sketches. Each task sketches its partition, and only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
)

from ledgerhouse.functions.accounts import LEDGER_ACCOUNT
from ledgerhouse.operators.legs import SIDES, posting_legs
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    join_effective_version,
)
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BUCKET_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# Number of per-partition sketches in each intermediate merge. Merging in two stages keeps the final merge small.
SKETCHES_PER_MERGE = 1000


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact leg count and approximate distinct counterparty count per ledger account, monthly and overall."""
    books = Books.from_folder(spark, data_dir)
    ledger_exprs = [f"{LEDGER_ACCOUNT} AS ledger_account"]
    return (
        join_effective_version(
            posting_legs(books.postings),
            books.accounts,
            ACCOUNT_VERSION_COLUMNS,
            ledger_exprs,
            days=books.booking_days(),
        )
        .groupBy("ledger_account", expr("trunc(on_date, 'month') AS month"))
        .agg(
            expr("count(*) AS legs"),
            hll_sketch_agg("counterparty_rk", HLL_BUCKET_BITS).alias("sketch"),
        )
        .selectExpr(
            "*", "explode(array(left(CAST(month AS string), 7), 'all')) AS period"
        )
        .groupBy("ledger_account", "period")
        .agg(
            expr("sum(legs) AS legs"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS counterparties"),
        )
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive credit amounts per currency and month. Each result is an observed amount."""
    books = Books.from_folder(spark, data_dir)
    booking_days = books.booking_days()
    group_cols = ["currency_rk", "month_start"]
    credits_df = books.postings.filter("credit_amount > 0").selectExpr(
        "oper_date",
        "credit_account_rk AS account_rk",
        "credit_amount",
        "trunc(oper_date, 'month') AS month_start",
        "CAST(credit_amount AS double) AS size",
    )

    def with_currency(df: DataFrame) -> DataFrame:
        return join_effective_version(
            df,
            books.accounts,
            ACCOUNT_VERSION_COLUMNS,
            ["currency_rk"],
            day="oper_date",
            days=booking_days,
        )

    quantiles_agg = percentile_approx(
        "size", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    estimates_df = materialize(
        with_currency(credits_df)
        .groupBy(*group_cols)
        .agg(expr("count(*) AS postings"), quantiles_agg.alias("sizes"))
        .select(
            *group_cols,
            "postings",
            inline(arrays_zip(lit(list(percents)), "sizes")).alias("pct", "size"),
        )
    )
    # The sketch uses doubles, which can lose precision. A second scan recovers the exact amount for each estimate.
    return (
        with_currency(credits_df.join(estimates_df, "size", "left_semi"))
        .join(estimates_df, [*group_cols, "size"])
        .groupBy(*group_cols, "pct", "postings")
        .agg(expr("min(credit_amount) AS amount"))
    )


def approx_busiest_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """For each side, return the accounts that appear in at least `share` of all postings, with approximate counts.

    Accounts below `share / 2` are never returned. The frequent-items sketch has an error below `share / 7`,
    so a threshold of `0.75 * share` satisfies both bounds.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    merge_group = expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}")
    top_k_sql = ", ".join(
        f"'{side}', approx_top_k_estimate({side}, {top_k})" for side in SIDES
    )
    return (
        Books.from_folder(spark, data_dir)
        .postings.withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(
            expr("count(*) AS postings"),
            *(
                expr(
                    f"approx_top_k_accumulate({side}_account_rk, {max_items_tracked}) AS {side}"
                )
                for side in SIDES
            ),
        )
        # Group by a constant: on an empty table, a global aggregate would have no sketches for Spark to combine and fail.
        .groupBy(lit("all"))
        .agg(
            expr("sum(postings) AS total_postings"),
            *(
                expr(f"approx_top_k_combine({side}, {max_items_tracked}) AS {side}")
                for side in SIDES
            ),
        )
        .selectExpr(
            f"stack({len(SIDES)}, {top_k_sql}) AS (side, top)", "total_postings"
        )
        .selectExpr("side", "inline(top) AS (account_rk, postings)", "total_postings")
        .filter(f"postings >= {0.75 * share} * total_postings")
    )
