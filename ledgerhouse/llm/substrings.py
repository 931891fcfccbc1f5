"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using recompression.

Each sliding window of words is assigned an *anchor*, a high-level interior symbol shared by all copies of the window.
The windows around one occurrence of an anchor form a *window range*. Ranges are about ten words apart, and only
ranges are shuffled for the whole corpus. Three global passes then filter and verify the candidates:

1. Group by anchor. A range with a unique anchor has no duplicates. If several ranges share an anchor and all have
   the same content, they are all duplicates.
2. Group by content. Where an anchor's ranges differ, those with matching content are duplicates, and one
   representative per distinct content goes to the next pass.
3. Group by window. The few remaining ranges are hashed and counted per window to find exact duplicate boundaries.

Each pass counts with partial aggregation and joins back in a way that lets Spark split skewed partitions, so a passage
may occur in any number of documents. Equality is based on two 64-bit hashes: the anchor hash and the content hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.llm.corpus import DOCUMENT_KEY_TYPE, document_key, read_table
from ledgerhouse.llm.hashing import RangeHasher, prefix_sums, concat_ranges
from ledgerhouse.llm.recompression import select_window_anchors
from ledgerhouse.llm.runtime import chunk_batches, map_batches, store, to_utf8_bytes
from ledgerhouse.operators.skew import prepare_skew_join_lookup

WINDOW_WORDS = 35
# Long texts are recompressed in overlapping chunks of this many windows. Chunking does not change the anchors.
WINDOWS_PER_CHUNK = 1 << 16

_WINDOW_RANGE_COLUMNS = (
    f"key {DOCUMENT_KEY_TYPE}, anchor long, content long, start int, n_windows int"
)
_RESULT_COLUMNS = "doc_id long, n_words long, n_removed long, spans array<struct<start: int, end: int>>, text string"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    words_per_text = [text.split() for text in to_utf8_bytes(texts)]
    offsets = prefix_sums(np.array([len(words) for words in words_per_text], np.int64))
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(words_per_text)),
            np.uint64,
            offsets[-1],
        ),
        offsets,
    )


def _build_window_range_batch(
    keys: pa.Array, anchors, content_hashes, starts, n_windows
) -> pa.RecordBatch:
    columns = [
        anchors.view(np.int64),
        content_hashes.view(np.int64),
        starts.astype(np.int32),
        n_windows.astype(np.int32),
    ]
    return pa.record_batch(
        [keys, *columns], ["key", "anchor", "content", "start", "n_windows"]
    )


def _extract_window_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit a range and its content hash per anchor occurrence, from the first to the last window that selected it."""
    for chunk in chunk_batches(batches):
        word_hashes, offsets = _hash_words(chunk["text"])
        all_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
        )
        for window_offset in range(0, len(all_starts), WINDOWS_PER_CHUNK):
            segment_start = all_starts[window_offset]
            starts = (
                all_starts[window_offset : window_offset + WINDOWS_PER_CHUNK]
                - segment_start
            )
            segment = word_hashes[segment_start : segment_start + starts[-1] + window]
            occurrences, anchors = (
                column[starts] for column in select_window_anchors(segment, window)
            )
            run_bounds = np.flatnonzero(np.diff(occurrences, prepend=-1, append=-1))
            _, first_runs, run_to_range = np.unique(
                occurrences[run_bounds[:-1]], return_index=True, return_inverse=True
            )
            range_starts = run_bounds[first_runs]
            range_ends = np.zeros(len(first_runs), np.int64)
            np.maximum.at(range_ends, run_to_range, run_bounds[1:])
            hash_sums = prefix_sums(RangeHasher(segment)(starts, starts + window))
            positions = segment_start + starts[range_starts]
            rows = np.searchsorted(offsets, positions, "right") - 1
            keys = chunk["key"].take(rows)
            content_hashes = hash_sums[range_ends] - hash_sums[range_starts]
            yield _build_window_range_batch(
                keys,
                anchors[range_starts],
                content_hashes,
                positions - offsets[rows],
                range_ends - range_starts,
            )


def _split_window_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split the ranges in each row's `asked` column into single-window ranges."""
    for chunk in chunk_batches(batches):
        word_hashes, offsets = _hash_words(chunk["text"])
        anchors, range_starts, sizes = (
            column.to_numpy() for column in chunk["asked"].flatten().flatten()
        )
        rows = np.repeat(
            np.repeat(
                np.arange(len(chunk)), pc.list_value_length(chunk["asked"]).to_numpy()
            ),
            sizes,
        )
        starts = concat_ranges(range_starts, sizes)
        content_hashes = RangeHasher(word_hashes)(
            offsets[rows] + starts, offsets[rows] + starts + window
        )
        yield _build_window_range_batch(
            chunk["key"].take(rows),
            np.repeat(anchors, sizes),
            content_hashes,
            starts,
            np.ones_like(starts),
        )


def _find_repeated_window_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return `key`, `start` and `n_windows` for ranges that together cover exactly the duplicated windows."""
    window_ranges = store(
        map_batches(
            texts, partial(_extract_window_ranges, window=window), _WINDOW_RANGE_COLUMNS
        )
    )
    shared_anchors = (
        window_ranges.groupBy("anchor")
        .agg(
            expr("count(*) > 1 AS shared"),
            expr("min(content) != max(content) AS disputed"),
        )
        .filter("shared")
    )
    candidates = store(
        window_ranges.join(prepare_skew_join_lookup(shared_anchors), "anchor")
    )

    ambiguous_ranges = candidates.filter("disputed")
    join_keys = ["anchor", "content"]
    content_groups = ambiguous_ranges.groupBy(*join_keys).agg(
        expr("count(*) > 1 AS has_twin"), expr("min(key) AS witness")
    )
    flagged_ranges = store(
        ambiguous_ranges.join(prepare_skew_join_lookup(content_groups), join_keys)
    )

    ranges_to_verify = expr("collect_set(struct(anchor, start, n_windows)) AS asked")
    representatives = texts.join(
        prepare_skew_join_lookup(
            flagged_ranges.filter("key = witness").groupBy("key").agg(ranges_to_verify)
        ),
        "key",
    )
    windows = store(
        map_batches(
            representatives,
            partial(_split_window_ranges, window=window),
            _WINDOW_RANGE_COLUMNS,
        )
    )
    duplicate_windows = windows.join(
        prepare_skew_join_lookup(
            windows.groupBy(*join_keys).count().filter("count > 1")
        ),
        join_keys,
        "left_semi",
    )

    output_cols = ["key", "start", "n_windows"]
    duplicate_ranges = (
        candidates.filter("NOT disputed")
        .select(*output_cols)
        .union(flagged_ranges.filter("has_twin").select(*output_cols))
    )
    return duplicate_ranges.union(duplicate_windows.select(*output_cols))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        n_words = []
        n_removed = []
        all_spans = []
        cleaned_texts = []
        for text, starts, ends in zip(
            to_utf8_bytes(chunk["text"]), chunk["starts"], chunk["ends"]
        ):
            words = text.split()
            kept_words = []
            spans = []
            cursor = 0
            for start, end in zip(
                starts.values.to_numpy().tolist(), ends.values.to_numpy().tolist()
            ):
                kept_words += words[cursor:start]
                span_start = spans.pop()[0] if spans and start <= cursor else start
                cursor = max(cursor, end)
                spans.append((span_start, cursor))
            kept_words += words[cursor:]
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept_words))
            all_spans.append(spans)
            cleaned_texts.append(b" ".join(kept_words))
        columns = [
            n_words,
            n_removed,
            pa.array(all_spans, _SPANS_TYPE),
            pa.array(cleaned_texts).view(pa.string()),
        ]
        yield pa.record_batch(
            [chunk["doc_id"], *columns],
            ["doc_id", "n_words", "n_removed", "spans", "text"],
        )


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the removed word `spans` and the deduplicated `text` for each row.

    Text is split on ASCII whitespace, and the remaining words are joined with single spaces. A word is removed if it
    is part of `window` consecutive words that also occur at any other position in the input, including in the same
    text. All occurrences are removed, including the first.

    Null text has no words and becomes an empty string. Text shorter than the window keeps all its words. Duplicate
    rows count as repeated passages. Rows with a duplicate or null id each get their own result. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = documents.select(document_key(documents).alias("key"), "text")
    spans_to_remove = (
        _find_repeated_window_ranges(texts, window)
        .groupBy("key")
        .agg(
            expr(
                f"sort_array(collect_set(struct(start, start + n_windows + {window - 1} AS end))) AS cuts"
            )
        )
    )
    texts_with_spans = texts.join(store(spans_to_remove), "key", "left").selectExpr(
        "key.doc_id",
        "text",
        "coalesce(cuts.start, array()) AS starts",
        "coalesce(cuts.end, array()) AS ends",
    )
    return map_batches(texts_with_spans, _cut, _RESULT_COLUMNS)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, removed word count and the SHA-256 digest of its remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
