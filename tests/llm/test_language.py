"""Tests for language identification, using a naive substring search as the reference and held-out documents."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerhouse.llm.language import (
    BLOCK_BYTES,
    SuffixAutomaton,
    document_languages,
    identify_languages,
    phrase_counts,
    train_language_model,
)
from tests.llm.support import create_documents_df
from tests.support import assert_rows_equal

ENGLISH = "the quick brown fox jumps over the lazy dog and then it goes home "
RUSSIAN = "съешь же ещё этих мягких французских булок да выпей чаю "
SHORT_BYTES = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=60).map(bytes)


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    count = 0
    for offset in range(0, len(text), BLOCK_BYTES):
        block = text[offset : offset + BLOCK_BYTES]
        while block:
            length = 1
            while length < len(block) and block[: length + 1] in sample:
                length += 1
            block, count = block[length:], count + 1
    return count


@given(
    SHORT_BYTES.filter(bool),
    st.lists(SHORT_BYTES | st.binary(max_size=5), min_size=1, max_size=4),
)
def test_suffix_automaton_finds_longest_matches(sample, texts):
    texts = [*texts, texts[0] * 40]
    counts = phrase_counts(texts, [SuffixAutomaton.of(sample)])
    assert counts[:, 0].tolist() == [
        reference_phrase_count(text, sample) for text in texts
    ]


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    rows = predictions_df.select("held_out", "lang", "lang_pred", "score").collect()
    held_out_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == 1000 and 300 < len(held_out_correct) < 370
    assert sum(held_out_correct) >= 0.98 * len(held_out_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows_and_scores_long_text_in_full(spark):
    training_rows = [
        (1, ENGLISH, "en"),
        (None, RUSSIAN, "ru"),
        (3, None, "de"),
        (4, "12 ?", "fr"),
        (5, "zzz", None),
    ]
    model = train_language_model(
        create_documents_df(
            spark, [*training_rows, training_rows[0], (6, ENGLISH, "twin")]
        )
    )
    assert model.languages == ("en", "ru", "twin")

    rows = [
        (1, None),
        (2, ""),
        (3, "½ 42 !"),
        (4, "THE DOG"),
        (4, "THE DOG"),
        (None, ENGLISH * 200 + RUSSIAN * 20_000),
    ]
    documents_df = create_documents_df(spark, rows).withColumnRenamed("source", "score")
    result_df = identify_languages(documents_df, model)
    assert result_df.columns == [*documents_df.columns, "lang_pred", "bits_per_byte"]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "lang_pred", "round(score, 1)"),
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (4, "en", 0.5),
            (4, "en", 0.5),
            (None, "ru", 1),
        ],
    )


def test_enforces_sample_and_model_size_limits(spark):
    documents_df = create_documents_df(
        spark,
        [
            (doc_id, f"{doc_id} {ENGLISH * 50}", f"l{doc_id % 3}")
            for doc_id in range(60)
        ],
    )
    model = train_language_model(documents_df, sample_chars=2048)
    assert [
        1000 < automaton.sample_bytes <= 2048 + 8 for automaton in model.automata
    ] == [True] * 3
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(documents_df, sample_chars=2048, max_total_chars=5000)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_documents_df(spark, [])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert (
        identify_languages(create_documents_df(spark, [(1, ENGLISH)]), model)
        .first()
        .lang_pred
        == "und"
    )
