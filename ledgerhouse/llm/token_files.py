"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder contains one shard per range of document ids, and a Parquet table `index` with one row per shard:

    <shard>.tokens    concatenated token ids: uint16 if the vocabulary fits, otherwise uint32
    <shard>.offsets   uint64: each document's start offset in the shard, followed by the last document's end offset
    <shard>.docs      int64: document ids

All numbers are little-endian. A shard's `base` in the index is the total token count of the preceding shards.
Each task attempt writes to unique file names and readers only open shards listed in the index, so orphaned files
from a lost executor are never read.
"""

from __future__ import annotations

import os
import pickle
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from tokenizers import Tokenizer

from ledgerhouse.llm.corpus import read_table
from ledgerhouse.llm.runtime import chunk_batches, map_batches, store
from ledgerhouse.sources.folders import Folder
from ledgerhouse.sources.scratch import create_scratch_folder

CORPUS_TOKENIZER = "word_bpe_49k.json"
CORPUS_END_ID = 1
# Approximate size limit of each Python worker's cache of token ids by word.
WORD_CACHE_BYTES = 40 << 20

_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = ".,;:!?"
_BYTES_PER_CHUNK = 4 << 20
_TOKENS_PER_BATCH = 1 << 21
_SHARD_SCHEMA = "shard long, name string, token_bytes long, n_docs long, n_tokens long"


def _get_offsets(values: pa.Array) -> np.ndarray:
    """Return the byte offsets of a string or binary array's values, including the final end offset."""
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )


def _with_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return an array that shares the data buffer of `values` but uses the given offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), values.buffers()[2]]
    return pa.Array.from_buffers(values.type, len(offsets) - 1, buffers)


class TextEncoder:
    """Encodes texts as token ids packed into bytes."""

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.dtype,
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts.to_pylist()]


class WordEncoder(TextEncoder):
    """A caching encoder for tokenizers that ignore case and whitespace and split letters from punctuation.

    Each distinct word and each run of trailing punctuation is tokenized once and cached.
    """

    def __init__(
        self, definition: str, end_id: int, cache_bytes: int = WORD_CACHE_BYTES
    ) -> None:
        super().__init__(definition, end_id)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self._cache_bytes = cache_bytes
        self._parting: dict[str, bool] = {}

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def _parts_from_signs(self, letter: str) -> bool:
        """Return whether the tokenizer splits `letter` from trailing punctuation.

        False for letters such as U+0130 (dotted capital I), which normalize to a letter plus a combining mark.
        Trailing punctuation is then grouped with the mark.
        """
        if letter not in self._parting:
            self._parting[letter] = np.array_equal(
                self._ids(f"{letter}."), self._ids(f"{letter} .")
            )
        return self._parting[letter]

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids of each segment.

        Boundaries come from end-of-word markers if all segments are alphabetic and there is one marker per segment.
        Otherwise, fall back to the tokenizer's `word_ids`.
        """
        words = segments.to_numpy(zero_copy_only=False).tolist()
        ids = self._ids(" ".join(words) if all(map(str.isalpha, words)) else "")
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        if len(offsets) != len(words) + 1:
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.dtype)
            offsets = np.searchsorted(encoding.word_ids, range(len(words) + 1))
        return _with_offsets(pa.array([ids.tobytes()]), offsets * self.dtype.itemsize)

    def _look_up(self, segments: pa.Array) -> pa.Array:
        dict_array = segments.dictionary_encode()
        cache_indices = np.full(len(dict_array.dictionary), -1)
        matches = pc.index_in(self._known, dict_array.dictionary)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[
            pc.sort_indices(
                pc.utf8_is_alpha(dict_array.dictionary.take(misses))
            ).to_numpy()
        ]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        uncached = dict_array.dictionary.take(misses)
        batches = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._tokenize, batches)])
        # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        if self._known.nbytes + self._known_ids.nbytes < self._cache_bytes:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(cache_indices[dict_array.indices.to_numpy()])

    def encode(self, texts: pa.Array) -> list[bytes]:
        words_per_text = pc.ascii_split_whitespace(texts)
        dict_array = words_per_text.flatten().dictionary_encode()
        stripped = pc.ascii_rtrim(dict_array.dictionary, _TRAILING_PUNCTUATION)
        last_chars = pc.utf8_slice_codeunits(stripped, -1).dictionary_encode()
        splits_after = pa.array(
            map(self._parts_from_signs, last_chars.dictionary.to_pylist()), pa.bool_()
        )
        is_splittable = pc.and_(
            pc.utf8_is_alpha(stripped), splits_after.take(last_chars.indices)
        )
        words = pc.if_else(
            is_splittable, pc.ascii_lower(dict_array.dictionary), dict_array.dictionary
        )
        # Split each word into two segments: (letters, punctuation) if splittable, otherwise ("", word).
        segment_offsets = np.repeat(_get_offsets(words), 2)[:-1]
        segment_offsets[1::2] += pc.if_else(
            is_splittable, pc.binary_length(stripped), 0
        ).to_numpy()
        ids = self._look_up(_with_offsets(words, segment_offsets))
        ids = _with_offsets(ids, _get_offsets(ids)[::2]).take(dict_array.indices)
        return _with_offsets(
            ids, _get_offsets(ids)[words_per_text.offsets.to_numpy()]
        ).to_pylist()


def _supports_word_encoding(definition: str, end_id: int) -> bool:
    probe = pa.array(
        [" It's One,  TWO.\tthree!? four; ! ? 4 5\r\nsix:\x0bseven\x0ceight "]
    )
    return WordEncoder(definition, end_id).encode(probe) == TextEncoder(
        definition, end_id
    ).encode(probe)


def _build_encoder(
    _: Iterator[pa.RecordBatch], definition: str, end_id: int, by_word: bool
):
    if not by_word or _supports_word_encoding(definition, end_id):
        encoder = (
            WordEncoder(definition, end_id)
            if by_word
            else TextEncoder(definition, end_id)
        )
        yield pa.record_batch({"encoder": [pickle.dumps(encoder)]})


def _load_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int, by_word: bool
) -> TextEncoder:
    """Build the encoder in a task: the driver doesn't need the vocabulary and would never release its memory."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    build = partial(
        _build_encoder, definition=definition, end_id=end_id, by_word=by_word
    )
    if not (
        rows := map_batches(spark.range(0, 1, 1, 1), build, "encoder binary").collect()
    ):
        raise ValueError(
            f"{tokenizer_file} encodes case or white space, so it cannot be applied word by word"
        )
    return pickle.loads(rows[0].encoder)


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: TextEncoder
) -> Iterator[pa.RecordBatch]:
    chunks = chunk_batches(batches, _BYTES_PER_CHUNK)
    if (first_chunk := next(chunks, None)) is None:
        return
    filesystem, folder = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    n_docs = 0
    n_tokens = 0
    with (
        filesystem.open_output_stream(f"{folder}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{folder}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            encoded = [
                ids + encoder.end
                for ids in encoder.encode(chunk["text"].cast(pa.string()).fill_null(""))
            ]
            end_offsets = (
                n_tokens
                + np.cumsum([len(ids) for ids in encoded]) // encoder.dtype.itemsize
            )
            tokens_file.write(b"".join(encoded))
            offsets_file.write(end_offsets.astype("<u8"))
            docs_file.write(chunk["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(encoded), int(end_offsets[-1])
    sizes = {
        "token_bytes": encoder.dtype.itemsize,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([{"shard": shard_id, "name": name, **sizes}])


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the token ids in ascending `doc_id` order.

    `folder` must be accessible from all executors and contain no previous output. `by_word` is several times faster,
    but raises ValueError unless the tokenizer ignores case and whitespace.

    Null or empty text is encoded as just `end_id`. All rows are written, including duplicates: rows with the same id
    are ordered by text hash, and null ids sort last. Other columns are ignored. Empty input produces no shards.
    Truncation and padding are disabled, regardless of the tokenizer file's settings.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.exists("index"):
        raise FileExistsError(f"{folder} already holds token files")
    uri = target.uri
    encoder = spark.sparkContext.broadcast(
        _load_encoder(spark, tokenizer_file, end_id, by_word)
    )
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = (
        documents.selectExpr(
            "bigint(doc_id) AS doc_id",
            "make_valid_utf8(text) AS text",
            "xxhash64(text) AS text_hash",
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = store(
        map_batches(
            sorted_docs,
            lambda batches: _write_shard(batches, uri, encoder.value),
            _SHARD_SCHEMA,
        )
    )
    # The unpartitioned window is safe: it receives at most one row per input partition.
    shards.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS base"
    ).write.parquet(f"{folder}/index")


def _open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file as a memory map on a local filesystem, or for ranged reads on an object store."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    path = f"{folder}/{name}"
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _read_shard(uri: str, shard: dict, with_ids: bool) -> Iterator[pa.RecordBatch]:
    name = shard["name"]
    token_bytes = shard["token_bytes"]
    with (
        _open_file(uri, f"{name}.offsets") as offsets_file,
        _open_file(uri, f"{name}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        non_null_doc_ids = pa.array(np.frombuffer(docs_file.read(), "<i8"))
    doc_ids = pa.concat_arrays(
        [
            non_null_doc_ids,
            pa.nulls(shard["n_docs"] - len(non_null_doc_ids), pa.int64()),
        ]
    )
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
    ).tolist()
    with _open_file(uri, f"{name}.tokens") as tokens_file:
        if (
            tokens_file.size() != shard["n_tokens"] * token_bytes
            or len(offsets) != shard["n_docs"] + 1
        ):
            raise OSError(
                f"the files of {name} don't have the sizes that the index gives"
            )
        for batch_start, batch_end in pairwise([*batch_starts, shard["n_docs"]]):
            batch_offsets = offsets[batch_start : batch_end + 1] - offsets[batch_start]
            ids = np.frombuffer(
                tokens_file.read_buffer(int(batch_offsets[-1]) * token_bytes),
                f"<u{token_bytes}",
            ).astype("<u4")
            columns = {
                "doc_id": doc_ids[batch_start:batch_end],
                "start": shard["base"] + offsets[batch_start:batch_end],
                "n_tokens": np.diff(batch_offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(batch_offsets.tolist())
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    batch_offsets.astype(np.int32), ids.astype(np.int64)
                )
            yield pa.record_batch(columns)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    The checksum is computed over the token ids as 32-bit integers, regardless of their width on disk.
    """
    uri = Folder(spark, folder).uri
    index = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(f"{folder}/index")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard, with_ids)

    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<long>" * with_ids
    )
    return map_batches(index.repartition(max(1, index.count())), read_shards, schema)


def tokenize_corpus(
    documents: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with the corpus tokenizer, then read back each document's offset, length and checksum.

    Files are written to `folder`, which defaults to a scratch folder kept for the lifetime of the application.
    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    folder = folder or create_scratch_folder(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], CORPUS_TOKENIZER
    )
    write_token_files(documents, folder, tokenizer_file, CORPUS_END_ID, by_word=True)
    return read_token_files(spark, folder, with_ids=False)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `documents` table as token files and return each document's offset, length and checksum."""
    return tokenize_corpus(read_table(spark, data_dir, "documents"))
