"""Detect benchmark contamination in training documents using a broadcast set of word n-gram hashes.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A window is an n-gram of
`window` consecutive words from a benchmark item, or the whole item if it is shorter. The scan probes the hash set
at every word position of every document. Only hashes are broadcast, so that more windows fit in memory; candidate
matches are then joined to the window text to rule out hash collisions. Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
    zip_with,
)

from ledgerhouse.llm.corpus import document_key, read_table
from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.sources.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is part of a benchmark match.
MAX_WORDS_PER_HIT = 20
MAX_BROADCAST_BYTES = 128 << 20

# Upper bound on the size of one 64-bit key in a broadcast hash table, including row and slot overhead.
_BYTES_PER_HASH = 88
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _tokenize(text_col: str) -> Column:
    lowered = translate(
        coalesce(text_col, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(f"[^{_SEPARATORS}]+"), 0)


def _explode_word_positions(
    texts: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per word position `start`, with the text's `words` and `hashes`; `start` is null if no words."""
    return (
        texts.select(*passthrough_cols, _tokenize("text").alias("words"))
        .selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr("*", "posexplode_outer(hashes) AS (start, word_hash)")
    )


def _window_hash(max_length: int, length: str | int) -> str:
    """Build SQL that hashes up to `length` words from `start`. Null arguments do not affect the hash."""
    return f"xxhash64({', '.join(f'if({i} < {length}, get(hashes, start + {i}), NULL)' for i in range(max_length))})"


def _passage_sql(length: str | int) -> str:
    """Build SQL that joins the words covered by `_window_hash` with single spaces."""
    return f"array_join(slice(words, start + 1, {length}), ' ')"


def build_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct windows of `benchmark` (item_id, text) as `window_hash`, `passage` and `item_ids`."""
    return (
        _explode_word_positions(benchmark, col("item_id").cast("string"))
        .filter(f"start <= greatest(size(words) - {window}, 0)")
        .groupBy(
            expr(f"{_window_hash(window, window)} AS window_hash"),
            expr(f"{_passage_sql(window)} AS passage"),
        )
        .agg(expr("array_sort(collect_set(item_id)) AS item_ids"))
    )


def _scan(documents: DataFrame, hash_set: DataFrame, lengths: list[int]) -> DataFrame:
    """Return each `passage` (`start` to `end`) whose hash is in the set, and one row per document flagged `head`."""
    # Share one expression across all lengths; one per length would generate a method too large for the JVM to compile.
    probes = (
        _explode_word_positions(documents, document_key(documents).alias("key"))
        .select("*", posexplode(lit(lengths)).alias("nth", "length"))
        .selectExpr(
            "key",
            "words",
            "start",
            "nth",
            "length",
            f"{_window_hash(max(lengths), 'length')} AS probe",
        )
    )
    return (
        probes.join(broadcast(hash_set), expr("probe = window_hash"), "left")
        .selectExpr(
            "key",
            "size(words) AS n_words",
            "nth = 0 AND coalesce(start, 0) = 0 AS head",
            "start",
            "least(start + length, size(words)) AS end",
            "window_hash",
            f"if(window_hash IS NULL, NULL, {_passage_sql('length')}) AS passage",
        )
        .filter("head OR window_hash IS NOT NULL")
    )


def _verify_matches(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the candidate passages that exactly match a benchmark window, with that window's `item_set`."""
    return candidates.join(
        prepare_skew_join_lookup(windows.drop("item_ids")), ["window_hash", "passage"]
    ).select("key", "start", "end", "item_set")


def _merge_spans(hits: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY key ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        hits.select("key", "start", "end")
        .distinct()
        .selectExpr("*", f"int(start > coalesce({prev_max_end}, -1)) AS opens")
        .selectExpr("*", f"sum(opens) OVER ({window_spec}) AS span")
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            expr("sum(end - start) AS n_hit"),
            expr("array_sort(collect_list(struct(start, end))) AS spans"),
        )
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_words_per_hit: int = MAX_WORDS_PER_HIT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `key`, `doc_id`, `n_words`, `n_hit`, word `spans`, `item_ids` and `contaminated` for each document.

    The benchmark windows are counted first. If their hashes exceed `max_broadcast_bytes` (about 1.5 million hashes
    by default), they are partitioned into sets of that size and the documents are scanned once per set.

    Null or empty text in either input has no words. Items with a null id still match but are omitted from `item_ids`,
    which is deduplicated. Duplicate documents and documents with a null id each get an output row. An empty benchmark
    matches nothing. Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    windows = materialize(
        build_benchmark_windows(benchmark, window).selectExpr(
            "*", "unhex(md5(to_json(item_ids))) AS item_set"
        )
    )
    n_windows, lengths = windows.selectExpr(
        "count(*)", "collect_set(size(split(passage, ' ')))"
    ).first()
    n_sets = n_windows * _BYTES_PER_HASH // max_broadcast_bytes + 1
    hashes = windows.select("window_hash").distinct()
    scans = [
        materialize(
            _scan(
                documents,
                hashes.filter(f"pmod(window_hash, {n_sets}) = {set_index}"),
                lengths or [window],
            )
        )
        for set_index in range(n_sets)
    ]
    hits = materialize(_verify_matches(reduce(DataFrame.union, scans), windows))
    matched_items = (
        hits.select("key", "item_set")
        .distinct()
        .join(
            prepare_skew_join_lookup(windows.select("item_set", "item_ids").distinct()),
            "item_set",
        )
        .selectExpr("key", "explode(item_ids) AS item_id")
        .groupBy("key")
        .agg(expr("array_sort(collect_set(item_id)) AS item_ids"))
    )
    return (
        scans[0]
        .filter("head")
        .select("key", "n_words")
        .join(_merge_spans(hits), "key", "left")
        .join(matched_items, "key", "left")
        .selectExpr(
            "key",
            "key.doc_id",
            "bigint(n_words) AS n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce({max_words_per_hit} * n_hit >= n_words, false) AS contaminated",
        )
    )


def drop_contaminated(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents that `find_contamination` flagged as contaminated, leaving the rest unchanged."""
    contaminated_keys = materialize(
        findings.filter("contaminated").select("key").distinct()
    )
    return documents.join(
        contaminated_keys,
        document_key(documents) == contaminated_keys["key"],
        "left_anti",
    )


def remove_hit_spans(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, preserving all rows and columns."""
    hit_spans = materialize(
        findings.filter("n_hit > 0").select("key", "spans").distinct()
    )
    text = documents["text"]
    spans = hit_spans["spans"]

    def drop_matched_tokens(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    # Wrap the tokens in a single-element array so the text is tokenized once rather than once per span.
    tokens = array(
        regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    )
    remaining_text = concat_ws(
        "",
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        transform(tokens, drop_matched_tokens)[0],
    )
    cleaned = when(spans.isNull(), text).otherwise(remaining_text).alias("text")
    joined = documents.join(
        hit_spans, document_key(documents) == hit_spans["key"], "left"
    )
    return joined.select(
        *(
            cleaned if name == "text" else documents[f"`{name}`"]
            for name in documents.columns
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matched word count, matched benchmark items and contamination flag."""
    findings = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return findings.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
