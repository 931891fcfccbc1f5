"""Executor-side I/O for large numbers of text files on a shared file system mounted on every node.

Spark's text source tracks every file on the driver, and its writer may spawn several `chmod` processes per file.
With a million small files, that overhead far exceeds the I/O itself. This module keeps the listing in a DataFrame.

Task functions are nested so that they are serialised by value and executors don't need this library installed.
"""

from __future__ import annotations

import codecs
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.sources.tables import NULL_PARTITION

BLOCK_BYTES = 4 << 20

# File names that Spark's readers skip, and characters that its writers escape in partition directory names.
_HIDDEN_FILE_PATTERN = re.compile(r"^[.]|^_[^=]*$|[.]_COPYING_$")
_RESERVED_CHAR_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

Batches = Iterator[pa.RecordBatch]


def _get_task_count(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list non-hidden files with their `size` and `path` (relative to `root`, with a leading slash)."""

    def list_entries(batches: Batches, recursive: bool) -> Batches:
        def scan_dir(directory: str) -> Iterator[tuple[str, int | None]]:
            with os.scandir(root + directory) as entries:
                for entry in (
                    entry
                    for entry in entries
                    if not _HIDDEN_FILE_PATTERN.search(entry.name)
                ):
                    path = f"{directory}/{entry.name}"
                    if entry.is_file():
                        yield path, entry.stat().st_size
                    elif entry.is_dir():
                        yield from scan_dir(path) if recursive else [(path, None)]

        for batch in batches:
            inputs = zip(batch["path"].to_pylist(), batch["size"].to_pylist())
            listing = (
                entry
                for path, size in inputs
                for entry in (scan_dir(path) if size is None else [(path, size)])
            )
            for chunk in batched(listing, 10_000):
                yield pa.record_batch(list(map(list, zip(*chunk))), schema=batch.schema)

    # A null size marks a directory. Top-level directories are distributed across tasks.
    root_df = spark.range(0, 1, 1, 1).selectExpr(
        "'' AS path", "CAST(NULL AS bigint) AS size"
    )
    top_level_df = root_df.mapInArrow(
        lambda batches: list_entries(batches, False), root_df.schema
    )
    return top_level_df.repartition(_get_task_count(spark), "path").mapInArrow(
        lambda batches: list_entries(batches, True), root_df.schema
    )


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Split each file into one row per byte range `[start, stop)`. An empty file produces one block."""
    offsets_expr = (
        f"explode(sequence(0L, greatest(size - 1, 0), {BLOCK_BYTES})) AS start"
    )
    return files.selectExpr("*", offsets_expr).selectExpr(
        "*", f"least(start + {BLOCK_BYTES}, size) AS stop"
    )


def read_blocks(blocks: DataFrame, root: str) -> DataFrame:
    """Add a `lines` column with the lines that start in each block, as bytes. A BOM-only file has no lines."""

    def read_partition(batches: Batches) -> Batches:
        def read_block_lines(path: str, start: int, stop: int) -> list[bytes]:
            with open(root + path, "rb") as file:
                if start:
                    file.seek(start - 1)
                    file.readline(stop - start + 1)
                data = file.read(stop - file.tell())
                if data and not data.endswith(b"\n"):
                    data += file.readline()
            return (
                data.removesuffix(b"\n").split(b"\n")
                if data and (start or data != codecs.BOM_UTF8)
                else []
            )

        for batch in batches:
            offset, buffered_bytes, lines = 0, 0, []
            for path, start, stop in zip(
                *(batch[name].to_pylist() for name in ("path", "start", "stop"))
            ):
                lines.append(read_block_lines(path, start, stop))
                buffered_bytes += stop - start
                if buffered_bytes >= BLOCK_BYTES or offset + len(lines) == len(batch):
                    yield batch.slice(offset, len(lines)).append_column(
                        "lines", pa.array(lines, pa.list_(pa.binary()))
                    )
                    offset = offset + len(lines)
                    buffered_bytes = 0
                    lines = []

    schema = blocks.selectExpr("*", "CAST(NULL AS array<binary>) AS lines").schema
    return blocks.repartition(
        _get_task_count(blocks.sparkSession), "path", "start"
    ).mapInArrow(read_partition, schema)


def write_parts(sorted_df: DataFrame, root: str, partition_cols: Sequence[str]) -> None:
    """Write `line_text` to a new directory with the same layout as `write.partitionBy(*partition_cols).text`.

    Each input partition must be sorted by `partition_cols`. The directory is published atomically, and a retried
    task overwrites its own part files.
    """
    staging_dir = os.path.join(os.path.dirname(root), f".staging-{uuid.uuid4().hex}")

    def write_partition(batches: Batches) -> Batches:
        def format_partition_dir(name: str, value: str | None) -> str:
            return f"{name}={_RESERVED_CHAR_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or NULL_PARTITION)}"

        def iter_chunks() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                lines = batch["line_text"].to_numpy(zero_copy_only=False)
                run_ends = {
                    end
                    for name in partition_cols
                    for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
                }
                for start, end in pairwise([0, *sorted(run_ends)]):
                    segments = (
                        format_partition_dir(name, batch[name][start].as_py())
                        for name in partition_cols
                    )
                    yield os.path.join(staging_dir, *segments), b"\n".join(
                        lines[start:end]
                    ) + b"\n"

        task_context = TaskContext.get()
        for partition_dir, chunks in groupby(iter_chunks(), itemgetter(0)):
            os.makedirs(partition_dir, exist_ok=True)
            with open(
                temp_path := f"{partition_dir}/.draft-{task_context.taskAttemptId()}",
                "wb",
            ) as file:
                file.writelines(data for _, data in chunks)
            os.replace(
                temp_path, f"{partition_dir}/part-{task_context.partitionId():08d}.txt"
            )
        yield from ()

    partition_exprs = (f"CAST({name} AS string) AS {name}" for name in partition_cols)
    output_df = sorted_df.selectExpr(
        *partition_exprs, "CAST(coalesce(line_text, '') AS binary) AS line_text"
    )
    os.makedirs(staging_dir)
    output_df.mapInArrow(write_partition, output_df.schema).write.format("noop").mode(
        "append"
    ).save()
    os.rename(staging_dir, root)
