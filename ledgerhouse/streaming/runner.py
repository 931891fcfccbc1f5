"""Shared utilities for streaming jobs: sources, checkpoints and query startup.

No job uses a watermark, because the ledger must not drop late-arriving rows. State, such as the message ids
tracked for deduplication, therefore grows with the stream. It is stored in RocksDB on the executors' disks
rather than on the heap, and checkpointed alongside the table.

To resume a job, restart it against the same warehouse. Spark replays the interrupted micro-batch, which is
safe because every sink here is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerhouse.schemas import TableSpec, ddl
from ledgerhouse.session import with_defaults, with_settings
from ledgerhouse.sources.folders import Folder
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.updates import stage_groups

# Number of state store partitions, fixed when a job first starts. Allow one per ten million message ids.
STATE_PARTITIONS_SETTING = "spark.ledgerhouse.streaming.statePartitions"
MAX_BYTES_PER_BATCH = 512 * 2**30

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` as a stream. The path may be a file or a directory that receives new files."""
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    )
    reader = spark.readStream.schema(ddl(spec.columns)).option(*rate_limit)
    # The file source only accepts a single file when the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{spec.name}.parquet}}")


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Drop redelivered messages by `message_id`, regardless of how late they arrive."""
    return messages_df.dropDuplicates(["message_id"])


def upsert(
    table: Table, rows: DataFrame, token: str | None = None, keep: str = "true"
) -> None:
    """Upsert a micro-batch by key, treating rows that fail `keep` as deletes. A retried `token` is not republished."""
    # The changes are read several times, so materialize them in unpublished staging files first.
    changes_df = table.read_staged(table.stage(rows, ()))
    if token is None or token != table.manifest().note:
        table.publish(
            stage_groups(
                table, changes_df.filter(keep), changes_df.select(*table.spec.key)
            ),
            note=token,
        )


def get_checkpoint_path(table: Table) -> str:
    """Return the checkpoint path for a table's job. Truncating the table changes the path, which resets the job."""
    return f"{table.folder.path}/_stream/{table.manifest().emptied_at}"


@contextmanager
def computed(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a stateful micro-batch so it is fully evaluated exactly once, even if read repeatedly or only in part."""
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()


def has_progress(spark: SparkSession, checkpoint_path: str) -> bool:
    return Folder(spark, checkpoint_path).last_match("offsets/[0-9]*") is not None


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a query. Without a `trigger_interval` (e.g. '1 minute'), process available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # Default to one shuffle partition per core: each has its own state store, and AQE cannot coalesce them.
    partition_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    state_partitions = spark.conf.get(STATE_PARTITIONS_SETTING, None)
    partition_overrides = (
        dict.fromkeys(partition_defaults, state_partitions) if state_partitions else {}
    )
    with with_settings(spark, partition_overrides), with_defaults(
        spark, _STATE_SETTINGS | partition_defaults
    ):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


def start_append_stream(
    rows: DataFrame, output_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet directory using Spark's built-in exactly-once file sink."""
    spark = rows.sparkSession
    checkpoint_path = f"{output_path}/_stream"
    if Folder(spark, output_path).last_match(
        "_spark_metadata/[0-9]*"
    ) and not has_progress(spark, checkpoint_path):
        raise ValueError(
            f"{output_path} has lost its checkpoint; Spark would take new rows for ones already written"
        )
    return start(
        spark,
        rows.writeStream.format("parquet").option("path", output_path),
        checkpoint_path,
        trigger_interval,
    )


def start_update_stream(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an aggregation in update mode. `write_batch` receives the aggregates updated by each micro-batch."""
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: write_batch(batch)
    )
    return start(table.spark, writer, get_checkpoint_path(table), trigger_interval)


def start_accumulating_stream(
    rows: DataFrame,
    add_batch: Callable[[DataFrame, str], None],
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that adds each micro-batch to stored totals. `add_batch` also receives an idempotency token."""
    if table.manifest().partitions and not has_progress(
        table.spark, get_checkpoint_path(table)
    ):
        raise ValueError(
            f"{table.spec.name} holds rows that this stream might count again; truncate it to start over"
        )
    writer = rows.writeStream.foreachBatch(
        lambda batch, batch_id: add_batch(batch, f"micro-batch {batch_id}")
    )
    return start(table.spark, writer, get_checkpoint_path(table), trigger_interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its exception."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
