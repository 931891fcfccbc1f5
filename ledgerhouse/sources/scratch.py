"""Scratch storage for intermediate results, in the shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerhouse-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. It exists until the application ends."""
    return Folder(spark, _get_checkpoint_root(spark)).create_temporary(
        f"ledgerhouse-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute `rows` once and return them as a Parquet scan.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
