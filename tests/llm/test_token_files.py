"""Test that token files exactly match the tokenizer's output for each full document."""

import os
import unicodedata
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerhouse.llm.token_files import (
    CORPUS_TOKENIZER,
    WordEncoder,
    document_token_files,
    read_token_files,
    write_token_files,
)
from tests import support
from tests.llm.support import create_documents_df, generate_text, with_edge_case_rows

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0　.,!?'-1½éÉΣİ中𝒳́̌",
    "J",
    "s",
    "'ll",
    "Word",
    "<|endoftext|>",
    "</w>",
]


def get_tokenizer_path(name=CORPUS_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8"), 1, cache_bytes=10_000
    )


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, word_encoder, texts):
    encoded = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in word_encoder.encode(pa.array(["skipped", *texts])[1:])
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_encoder_handles_punctuation_after_decomposable_letters(
    tokenizer, word_encoder
):
    letters = [
        letter
        for letter in map(chr, range(1 << 16))
        if letter.isalpha() and unicodedata.decomposition(letter)
    ]
    texts = [f"a{letter}, {letter}?! {letter}" for letter in letters]
    encoded = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in word_encoder.encode(pa.array(texts))
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"),
    [(CORPUS_TOKENIZER, 1, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_edge_case_rows_round_trip_through_token_files(
    spark, tmp_path, name, end_id, dtype
):
    rows = with_edge_case_rows([generate_text(seed, seed) for seed in range(40)])[::-1]
    output_dir = tmp_path / "token files é"
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    support.write_files(
        output_dir, {"shard-000001-lost.tokens": "left behind by a lost task"}
    )
    documents = create_documents_df(spark, rows)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents,
            str(output_dir),
            get_tokenizer_path(name),
            end_id,
            name == CORPUS_TOKENIZER,
        )

    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
    )
    expected = [
        (doc_id, [*encoding.ids, end_id])
        for (doc_id, _), encoding in zip(rows, encodings)
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in stored] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
        None,
    ]

    shards = spark.read.parquet(f"{output_dir}/index").orderBy("shard").collect()
    token_ids = np.concatenate(
        [np.memmap(output_dir / f"{shard.name}.tokens", dtype, "r") for shard in shards]
    )
    offsets = [
        np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r") for shard in shards
    ]
    starts = np.concatenate(
        [
            shard.base + shard_offsets[:-1]
            for shard, shard_offsets in zip(shards, offsets)
        ]
    )
    assert len(shards) > 3
    assert token_ids.tolist() == [token for row in stored for token in row.ids]
    assert (
        starts.tolist()
        == [row.start for row in stored]
        == [0, *np.cumsum([row.n_tokens for row in stored])[:-1]]
    )


def test_write_rejects_incompatible_tokenizer_and_existing_output(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            empty_df,
            str(tmp_path),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            by_word=True,
        )
    write_token_files(empty_df, str(tmp_path), get_tokenizer_path(), 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, str(tmp_path), get_tokenizer_path(), 1)


@pytest.mark.parametrize("by_word", [False, True])
def test_tokenizer_is_loaded_only_on_executors(
    spark, tmp_path, tokenizer, monkeypatch, by_word
):
    monkeypatch.setattr("ledgerhouse.llm.token_files.Tokenizer", None)
    text = "One short text."
    write_token_files(
        create_documents_df(spark, [(1, text, "en", "src0")]),
        str(tmp_path),
        get_tokenizer_path(),
        1,
        by_word,
    )
    (row,) = read_token_files(spark, str(tmp_path)).collect()
    assert row.ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_token_files_match_tokenizer_on_sample_data(spark, data_root, tokenizer):
    data_dir = str(data_root / "sf0.001")
    expected = []
    start = 0
    for row in (
        spark.read.parquet(f"{data_dir}/documents.parquet").orderBy("doc_id").collect()
    ):
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    support.assert_rows_equal(document_token_files(spark, data_dir), expected)
