"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

import re
from collections import Counter

import pytest

from ledgerhouse.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
    remove_hit_spans,
)
from tests.llm.support import (
    assert_matches_reference,
    create_documents_df,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal

BENCHMARK_TEXT = generate_text(1, 20)
BENCHMARK_ITEMS = [
    (9, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (11, "Two, Words"),
    (12, "É"),
    (None, "nameless"),
    (13, None),
    (14, "..."),
]


def create_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(doc_id, text):
    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(13, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if item_words
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions |= set(range(start, start + ngram_size))
            matched_item_ids |= {str(item_id)} - {"None"}
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(matched_item_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 2000, 600])
def test_contamination_matches_brute_force_search(spark, max_broadcast_bytes):
    words = BENCHMARK_TEXT.split()
    texts = [
        f"{generate_text(2, 30)} {BENCHMARK_TEXT.upper().replace(' ', '_ ')} two\nwords",
        " ".join(words[:12]),
        " ".join(words[:13] + words[5:]),
        f"{generate_text(3, 380)} {BENCHMARK_TEXT}",
        f"{generate_text(3, 381)} {BENCHMARK_TEXT}",
        f"{generate_text(4, 50_000)} {BENCHMARK_TEXT}",
        "é nameless two",
        "É",
    ]
    rows = with_edge_case_rows(texts)
    contamination_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in contamination_df.collect()
    ]
    assert Counter(actual) == Counter(reference_contamination(*row) for row in rows)


def test_removes_only_contaminated_documents_or_spans(spark):
    filler = generate_text(5, 100)
    rows = [
        (1, f"(Keep) two-WORDS! {filler} two words."),
        (2, f"* {BENCHMARK_TEXT}"),
        (2, "clean"),
        (None, None),
    ]
    documents_df = create_documents_df(spark, rows)
    contamination_df = find_contamination(
        documents_df, create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    filtered_df = drop_contaminated(documents_df, contamination_df)
    spans_removed_df = remove_hit_spans(documents_df, contamination_df)
    assert filtered_df.columns == spans_removed_df.columns == documents_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), [rows[0], *rows[2:]])
    assert_rows_equal(
        spans_removed_df.select("doc_id", "text"),
        [(1, f"(Keep) {filler} "), (2, "* "), *rows[2:]],
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        "ledgerhouse.llm.decontamination._window_hash",
        lambda max_length, length: "pmod(word_hash, 2)",
    )
    rows = [(1, f"{generate_text(6, 30)} two words"), (2, generate_text(7, 30))]
    contamination_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert_rows_equal(
        contamination_df.select("doc_id", "n_words", "n_hit"), [(1, 32, 2), (2, 30, 0)]
    )


def test_empty_tables(spark):
    documents_df = create_documents_df(spark, [(1, BENCHMARK_TEXT)])
    assert_rows_equal(
        find_contamination(documents_df, create_benchmark_df(spark, [])).select(
            "n_words", "n_hit"
        ),
        [(20, 0)],
    )
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_benchmark_overlap_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_reference(
        benchmark_overlap(spark, data_dir), "benchmark_overlap", data_dir
    )
