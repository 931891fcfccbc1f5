"""Anomaly scoring of postings against their ledger account pair, used to prioritise them for audit review.

The score is the sum of three surprisal (negative log-probability) components, so an auditor can see what drove it:

- *pair*: how rarely the debited ledger account pays the credited one;
- *kind*: how rare the posting kind (e.g. reversal, unbalanced, incomplete or weekend) is for the pair;
- *amount*: how far the log rouble amount is from the pair's mean, under a Student's t-distribution.

Each posting is compared with the *other* postings of its pair (leave-one-out), so a large outlier cannot mask itself
by inflating the baseline variance. Pair statistics are smoothed towards a bank-wide prior, so a pair with little
history still has a baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.controls.postings import BALANCE_TOLERANCE
from ledgerhouse.functions.accounts import LEDGER_ACCOUNT
from ledgerhouse.marts.lookups import convert_postings_to_roubles
from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.schemas import POSTINGS
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

# Weight of the bank-wide prior, as a pseudo-count of postings per pair.
PRIOR_POSTINGS = 5
# Degrees of freedom of the t-distribution: amounts have heavier tails than a normal distribution.
TAIL_WEIGHT = 30
# Lower bound on the standard deviation of a pair's log10 amounts.
MIN_SPREAD = 0.05

_BASELINE_KEY = ("debet_ledger", "credit_ledger", "kind")
_POSTING_KIND_SQL = f"""CASE WHEN debet_ledger IS NULL OR credit_ledger IS NULL THEN 'unknown_account'
                 WHEN credit_amount IS NULL OR debet_amount IS NULL THEN 'incomplete'
                 WHEN abs(debet_amount_rub - credit_amount_rub) > {BALANCE_TOLERANCE} THEN 'unbalanced'
                 WHEN credit_account_rk = debet_account_rk THEN 'to_self'
                 WHEN credit_amount < 0 THEN 'reversal'
                 WHEN credit_amount = 0 THEN 'zero'
                 WHEN weekday(oper_date) >= 5 THEN 'weekend'
                 ELSE 'ordinary' END"""


def build_posting_features(books: Books) -> DataFrame:
    """Return each posting with its ledger accounts, `kind` and `size` (log10 of the rouble amount)."""
    amount_rub_sql = (
        "CAST(greatest(abs(credit_amount_rub), abs(debet_amount_rub)) AS double)"
    )
    # Quantize to multiples of 1/256 so that sums and sums of squares are exact regardless of task completion order.
    log_amount_sql = f"rint(log10({amount_rub_sql}) * 256) / 256"
    return convert_postings_to_roubles(
        books, labels=[f"{LEDGER_ACCOUNT} AS ledger"]
    ).selectExpr(
        *POSTINGS.columns,
        "debet_ledger",
        "credit_ledger",
        f"{_POSTING_KIND_SQL} AS kind",
        f"{log_amount_sql} AS size",
    )


def compute_baselines(features_df: DataFrame) -> DataFrame:
    """Compute counts and moments per ledger account pair and kind. Output size is bounded by the chart of accounts."""
    moment_exprs = {
        "postings": "count(*)",
        "sized": "count(size)",
        "sizes": "sum(size)",
        "squares": "sum(size * size)",
    }
    group_stats_df = materialize(
        features_df.groupBy(*_BASELINE_KEY).agg(
            *(expr(f"{sql} AS {name}") for name, sql in moment_exprs.items())
        )
    )
    global_stats = group_stats_df.selectExpr(
        f"struct({', '.join(f'sum({name}) AS {name}' for name in moment_exprs)})"
    ).scalar()
    kind_counts_df = group_stats_df.groupBy("kind").agg(
        expr("sum(postings) AS of_kind")
    )
    return (
        group_stats_df.join(kind_counts_df, "kind")
        .withColumn("bank", global_stats)
        .selectExpr(
            *_BASELINE_KEY,
            "postings AS cell_postings",
            "sum(postings) OVER (PARTITION BY debet_ledger) AS payer_postings",
            *(
                f"sum({name}) OVER (PARTITION BY debet_ledger, credit_ledger) AS pair_{name}"
                for name in moment_exprs
            ),
            "of_kind / bank.postings AS usual_kind_share",
            "try_divide(bank.sizes, bank.sized) AS usual_size",
            "try_divide(bank.squares, bank.sized) AS usual_square",
        )
    )


def score_postings(features_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Score the postings that the baselines were computed from. `reason` names the largest score component."""

    def build_smoothed_mean_sql(
        leave_one_out_sum: str, prior_mean: str, leave_one_out_count: str
    ) -> str:
        return f"(({leave_one_out_sum} + {PRIOR_POSTINGS} * {prior_mean}) / ({leave_one_out_count} + {PRIOR_POSTINGS}))"

    mean_sql = build_smoothed_mean_sql(
        "pair_sizes - size", "usual_size", "pair_sized - 1"
    )
    mean_square_sql = build_smoothed_mean_sql(
        "pair_squares - size * size", "usual_square", "pair_sized - 1"
    )
    z_score_sql = f"(size - {mean_sql}) / sqrt(greatest({mean_square_sql} - {mean_sql} * {mean_sql}, {MIN_SPREAD ** 2}D))"
    surprisal_exprs = {
        "amount": f"coalesce({(TAIL_WEIGHT + 1) / 2}D * log1p(amount_deviation * amount_deviation / {TAIL_WEIGHT}), 0)",
        "kind": f"ln(1 / {build_smoothed_mean_sql('cell_postings - 1', 'usual_kind_share', 'pair_postings - 1')})",
        "pair": "ln(payer_postings / pair_postings)",
    }
    surprisal_cols = [f"{reason}_surprise" for reason in surprisal_exprs]
    reason_cases_sql = " ".join(
        f"WHEN {reason}_surprise THEN '{reason}'" for reason in surprisal_exprs
    )
    lookup_df = prepare_skew_join_lookup(baselines_df).withColumnsRenamed(
        {name: f"norm_{name}" for name in _BASELINE_KEY}
    )
    return (
        features_df.join(
            lookup_df,
            expr(" AND ".join(f"{name} <=> norm_{name}" for name in _BASELINE_KEY)),
        )
        .selectExpr("*", f"{z_score_sql} AS amount_deviation")
        .selectExpr(
            *POSTINGS.columns,
            *_BASELINE_KEY,
            "amount_deviation",
            *(f"{sql} AS {reason}_surprise" for reason, sql in surprisal_exprs.items()),
        )
        .selectExpr(
            "*",
            f"{' + '.join(surprisal_cols)} AS score",
            f"CASE greatest({', '.join(surprisal_cols)}) {reason_cases_sql} END AS reason",
        )
    )


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its anomaly `score` (higher is more anomalous) and the score's components."""
    features_df = materialize(
        build_posting_features(Books.from_folder(spark, data_dir))
    )
    return score_postings(features_df, materialize(compute_baselines(features_df)))
