"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.components import label_components
from ledgerhouse.llm.corpus import document_key, read_table, unique_column_name
from ledgerhouse.llm.gray_index import CODES_PER_TILE, find_hamming_links
from ledgerhouse.llm.runtime import make_text_udf, to_utf8_bytes
from ledgerhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Small enough that the per-bit counts of a batch fit in 16 bits.
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes, counting duplicates.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words` forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)], pa.int64()
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    codes_per_tile: int = CODES_PER_TILE,
) -> DataFrame:
    """Return each row's `key`, `doc_id`, `fingerprint`, `group` and `component_id` (its connected component's smallest id).

    Fingerprints are linked if their Hamming distance is at most `max_distance`. They are deduplicated before indexing,
    so a group of exact duplicates can be any size.

    Null or blank text has fingerprint zero and is linked normally. Duplicate rows each get an output row.
    Rows with a null id are also linked; `component_id` is null if every id in the group is null. All shingles count
    regardless of text length, and tied bits are 0. Other columns are ignored, and empty input produces empty output.
    """
    simhash_udf = make_text_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprints = materialize(
        documents.select(
            document_key(documents).alias("key"), simhash_udf("text").alias("node")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("node").agg(F.min("key.doc_id").alias("first_id"))
    )
    links = find_hamming_links(
        distinct_fingerprints.selectExpr("node AS code"), max_distance, codes_per_tile
    )
    clustered = fingerprints.join(
        label_components(distinct_fingerprints, links), "node"
    )
    return clustered.selectExpr(
        "key", "key.doc_id", "node AS fingerprint", "component_id", "leader AS group"
    )


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one unchanged row of `documents` per `cluster_by_simhash` group: the one with the smallest id."""
    join_key = unique_column_name(documents, "key")
    # Cast the key to string on both sides so that the deduplication and the join share one shuffle of the documents.
    canonical_keys = (
        groups.filter("doc_id <=> component_id")
        .groupBy("group")
        .agg(F.min("key").cast("string").alias(join_key))
    )
    deduplicated = documents.withColumn(
        join_key, document_key(documents).cast("string")
    ).dropDuplicates([join_key])
    return deduplicated.join(
        materialize(canonical_keys.select(join_key)), join_key
    ).drop(join_key)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
