"""Ingest the posting feed and monitor posting lateness."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.functions.times import start_of_hour
from ledgerhouse.schemas import POSTINGS, POSTING_FEED, TableSpec, ddl
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming.runner import (
    await_all,
    deduplicate_messages,
    read_stream,
    start_append_stream,
    start_update_stream,
    upsert,
)

# Both tables are append-only and written by Spark's exactly-once file sink. Read them with `landed_messages`.
ACCEPTED_MESSAGES = replace(POSTING_FEED, name="feed_postings")
QUARANTINED_MESSAGES = TableSpec(
    "logs", "feed_quarantine", {**POSTING_FEED.columns, "reject_reason": "string"}
)

HOURLY_LATENESS = TableSpec(
    "dm",
    "feed_lateness",
    {
        "hour_start": "timestamp_ntz",
        "messages": "bigint",
        "undated": "bigint",
        "backdated": "bigint",
        "max_days_back": "int",
    },
    key=("hour_start",),
)


def start_landing(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append deduplicated messages to the accepted table, or to quarantine if the date or an account is missing."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in POSTINGS.required
    )
    validated_df = feed.selectExpr("*", f"CASE {null_checks} END AS reject_reason")
    routes = (
        (ACCEPTED_MESSAGES, "reject_reason IS NULL"),
        (QUARANTINED_MESSAGES, "reject_reason IS NOT NULL"),
    )
    return [
        start_append_stream(
            deduplicate_messages(validated_df.filter(condition)).select(*spec.columns),
            warehouse.path(spec),
            trigger_interval,
        )
        for spec, condition in routes
    ]


def landed_messages(warehouse: Warehouse) -> DataFrame:
    """Return all committed messages, accepted or quarantined, with their `status` and `reject_reason`."""
    accepted_df, quarantined_df = (
        warehouse.spark.read.schema(ddl(spec.columns))
        .parquet(warehouse.path(spec))
        .withColumn("status", lit(status))
        for spec, status in (
            (ACCEPTED_MESSAGES, "accepted"),
            (QUARANTINED_MESSAGES, "quarantined"),
        )
    )
    messages = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    return messages.select(*POSTING_FEED.columns, "status", "reject_reason")


def read_landed_stream(warehouse: Warehouse) -> DataFrame:
    """Stream the ingested messages. They are already unique, so consumers need no deduplication state."""
    reader = warehouse.spark.readStream.schema(ddl(POSTING_FEED.columns))
    accepted_df, quarantined_df = (
        reader.parquet(warehouse.path(spec))
        for spec in (ACCEPTED_MESSAGES, QUARANTINED_MESSAGES)
    )
    return accepted_df.union(quarantined_df)


def start_lateness(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of total, undated and backdated messages from a deduplicated feed."""
    hourly_metrics = (
        feed.selectExpr(
            f"{start_of_hour('booked_at')} AS hour_start",
            "datediff(CAST(booked_at AS date), oper_date) AS days_back",
        )
        .groupBy("hour_start")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(days_back IS NULL) AS undated"),
            expr("count_if(days_back > 0) AS backdated"),
            expr("max(if(days_back > 0, days_back, NULL)) AS max_days_back"),
        )
    )
    table = warehouse.table(HOURLY_LATENESS)
    return start_update_stream(
        hourly_metrics, partial(upsert, table), table, trigger_interval
    )


def stream_posting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available feed messages and return them with their status."""
    warehouse = Warehouse.temporary(spark)
    await_all(*start_landing(read_stream(spark, data_dir, POSTING_FEED), warehouse))
    return landed_messages(warehouse)


def stream_booking_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available feed messages and return the hourly lateness metrics."""
    warehouse = Warehouse.temporary(spark)
    start_lateness(
        deduplicate_messages(read_stream(spark, data_dir, POSTING_FEED)), warehouse
    ).awaitTermination()
    return warehouse.table(HOURLY_LATENESS).read()
