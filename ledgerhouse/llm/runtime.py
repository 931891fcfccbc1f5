"""Helpers for running this package on executors with bounded memory and materializing large intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from ledgerhouse.session import with_defaults
from ledgerhouse.sources.folders import Folder
from ledgerhouse.sources.scratch import materialize, create_scratch_folder

# Bytes of text that a task processes at once. Its working arrays are a few dozen times larger.
CHUNK_BYTES = 1 << 20

_PACKAGE_NAME = __name__.partition(".")[0]


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship the library to the executors once per application, so it does not have to be installed there."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, source in _iter_module_sources(files(_PACKAGE_NAME), _PACKAGE_NAME):
            archive.writestr(path, source)
    spark = SparkSession.active()
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    folder.create_file(f"{_PACKAGE_NAME}-tasks.zip", zip_buffer.getvalue())
    context.addPyFile(f"{folder.path}/{_PACKAGE_NAME}-tasks.zip")


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library available on the executors first."""
    _ship_library(rows.sparkSession.sparkContext)
    return rows.mapInArrow(func, schema)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each about `chunk_bytes` in size and exceeding it by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the byte size of the `text` column."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], chunk_bytes):
            yield batch[chunk]


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies `func` to bounded chunks of texts, replacing invalid UTF-8 with U+FFFD."""
    _ship_library(spark.sparkContext)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return lambda text: arrow_udf(apply, return_type)(make_valid_utf8(text))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its shuffle files, which are no longer needed."""
    with with_defaults(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)
