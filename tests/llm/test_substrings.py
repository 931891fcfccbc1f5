"""Test substring deduplication against a brute-force reference that counts every sliding window."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhouse.llm.hashing import mix64
from ledgerhouse.llm.recompression import select_window_anchors
from ledgerhouse.llm.substrings import (
    WINDOWS_PER_CHUNK,
    remove_repeated_passages,
    repeated_passage_report,
)
from tests.llm.support import (
    assert_matches_reference,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)


def reference_substring_dedup(rows, window):
    tokenized = [(text or "").encode().split() for _, text in rows]
    windows = [
        [b" ".join(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(passage for passages in windows for passage in passages)
    for (doc_id, _), words, passages in zip(rows, tokenized, windows):
        removed = {
            pos + offset
            for pos, passage in enumerate(passages)
            if counts[passage] > 1
            for offset in range(window)
        }
        deduplicated_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), frozenset(
            removed
        ), deduplicated_text.decode()


def assert_matches_reference_dedup(spark, rows, window):
    actual = [
        (
            *row[:3],
            frozenset(pos for start, end in row.spans for pos in range(start, end)),
            row.text,
        )
        for row in remove_repeated_passages(
            create_documents_df(spark, rows), window
        ).collect()
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(rows, window))


@settings(deadline=None)
@given(
    *[
        st.lists(st.integers(1, 4), min_size=min_size, max_size=40)
        for min_size in (1, 0, 0, 0)
    ]
)
def test_window_anchor_is_independent_of_context(passage, prefix, separator, suffix):
    def get_anchors(words):
        return select_window_anchors(mix64(np.array(words, np.uint64)), len(passage))[1]

    anchors = get_anchors(prefix + passage + separator + passage + suffix)
    assert (
        anchors[len(prefix)]
        == anchors[len(prefix + passage + separator)]
        == get_anchors(passage)[0]
    )


def test_anchors_are_sparse():
    occurrences, _ = select_window_anchors(
        mix64(np.arange(20_000, dtype=np.uint64)), 35
    )
    assert len(np.unique(occurrences)) < 20_000 / 10


def test_removes_only_repeats_of_at_least_window_length(spark):
    exact_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    frequent_passage = generate_text(3, 60)
    long_text = generate_text(4, WINDOWS_PER_CHUNK + 500)
    texts = [
        *(
            f"{generate_text(seed, 40)} {exact_passage} {generate_text(-seed, 9)}\n{short_passage} end{seed}"
            for seed in (10, 11)
        ),
        exact_passage.replace(" ", " \t\r"),
        exact_passage.upper(),
        f"{generate_text(5, 36)} apart {generate_text(5, 36)}",
        *("la " * 35, "lo " * 36, "a b " * 18, "c d " * 19, "x " * 20 + "y " * 500),
        long_text,
        " ".join(long_text.split()[WINDOWS_PER_CHUNK - 20 : WINDOWS_PER_CHUNK + 50]),
        *(
            f"{generate_text(seed, seed % 50)} {frequent_passage} {generate_text(-seed, seed % 7)}"
            for seed in range(100, 300)
        ),
        *[generate_text(6, 80)] * 50,
    ]
    assert_matches_reference_dedup(spark, with_edge_case_rows(texts), 35)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 5000), (8, 3), (14, 2)])
def test_removes_random_repeats_from_limited_vocabulary(spark, window, vocabulary):
    assert_matches_reference_dedup(
        spark,
        [(seed, generate_text(seed, seed, vocabulary)) for seed in range(100)],
        window,
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference_dedup(spark, [], 35)


def test_report_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_reference(
        repeated_passage_report(spark, data_dir), "repeated_passage_report", data_dir
    )
