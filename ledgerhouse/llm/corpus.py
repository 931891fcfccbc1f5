"""Corpus table reader and column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key(documents: DataFrame) -> Column:
    """Return the key for joining results back to `documents`: a struct of the ID and a hash of the text.

    The key is never null, and it distinguishes different texts with duplicate or null IDs.
    """
    return struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    )


DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `rows`, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
