"""Detect debit bursts by sessionizing the posting feed per account, with a maximum gap of 30 minutes.

Spark's session windows require a watermark, which would drop late messages. Sessions are stored in a table instead,
partitioned by end date. Short sessions are stored too, since a late message may merge two of them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.functions.money import sum_money
from ledgerhouse.functions.times import minutes_since_epoch
from ledgerhouse.periods import ONE_DAY
from ledgerhouse.schemas import MONEY, POSTING_FEED, TableSpec
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming.runner import (
    computed,
    deduplicate_messages,
    read_stream,
    start_accumulating_stream,
    upsert,
)

GAP_MINUTES = 30
MIN_MESSAGES = 5
DEBIT_RUNS = TableSpec(
    "dm",
    "debit_runs",
    {
        "last_day": "date",
        "account_rk": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "messages": "bigint",
        "debet_amount": MONEY,
    },
    key=("last_day", "account_rk", "last_at"),
    day_column="last_day",
)


def _aggregate_time_buckets(messages: DataFrame) -> DataFrame:
    """Aggregate messages into 30-minute buckets, at most 48 per account per day. A bucket cannot span two sessions."""
    time_bucket = expr(
        f"floor({minutes_since_epoch('booked_at')} / {GAP_MINUTES}) AS slot"
    )
    return messages.groupBy(expr("debet_account_rk AS account_rk"), time_bucket).agg(
        expr("min(booked_at) AS first_at"),
        expr("max(booked_at) AS last_at"),
        expr("count(*) AS messages"),
        sum_money("debet_amount"),
    )


def _merge_sessions(existing_sessions: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the rows to upsert: sessions with a new bucket, plus zero-message tombstones for those they supersede."""
    account_window = "PARTITION BY account_rk ORDER BY first_at"
    previous_end = f"max(last_at) OVER ({account_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    session_window = "PARTITION BY account_rk, run"
    return (
        existing_sessions.unionByName(buckets, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"first_at - {previous_end} > INTERVAL {GAP_MINUTES} MINUTES AS after_gap",
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({account_window}) AS run")
        .selectExpr(
            "*",
            f"row_number() OVER ({session_window} ORDER BY last_at DESC, slot NULLS FIRST) = 1 AS ends_run",
        )
        .selectExpr(
            "CAST(last_at AS date) AS last_day",
            "account_rk",
            f"min(first_at) OVER ({session_window}) AS first_at",
            "last_at",
            f"if(ends_run, sum(messages) OVER ({session_window}), 0) AS messages",
            f"if(ends_run, sum(debet_amount) OVER ({session_window}), NULL) AS debet_amount",
            f"count(slot) OVER ({session_window}) > 0 AND (ends_run OR slot IS NULL) AS is_change",
        )
        .filter("is_change")
    )


def start_bursts(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain debit sessions from a deduplicated feed. Each micro-batch reads only the days it can affect."""
    sessions_table = warehouse.table(DEBIT_RUNS)

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        with computed(batch_df) as messages:
            earliest_day = (
                messages.selectExpr("CAST(min(booked_at) AS date)").first()[0]
                or date.max
            )
            recent_sessions = sessions_table.read(
                day for day in sessions_table.days() if day >= earliest_day - ONE_DAY
            )
            buckets = _aggregate_time_buckets(messages)
            candidate_sessions = recent_sessions.join(
                buckets, "account_rk", "left_semi"
            )
            upsert(
                sessions_table,
                _merge_sessions(candidate_sessions, buckets),
                batch_token,
                keep="messages > 0",
            )

    return start_accumulating_stream(
        feed.filter("debet_account_rk IS NOT NULL"),
        process_batch,
        sessions_table,
        trigger_interval,
    )


def read_bursts(warehouse: Warehouse, min_messages: int = MIN_MESSAGES) -> DataFrame:
    """Return sessions with at least `min_messages` messages, including sessions that are still open."""
    return (
        warehouse.table(DEBIT_RUNS)
        .read()
        .filter(col("messages") >= min_messages)
        .drop("last_day")
    )


def stream_account_bursts(
    spark: SparkSession, data_dir: str, min_messages: int = MIN_MESSAGES
) -> DataFrame:
    """Process all available feed messages and return the debit bursts."""
    warehouse = Warehouse.temporary(spark)
    start_bursts(
        deduplicate_messages(read_stream(spark, data_dir, POSTING_FEED)), warehouse
    ).awaitTermination()
    return read_bursts(warehouse, min_messages)
