"""Test each corpus pipeline stage on documents it should filter out. The insult and the texts are synthetic."""

import pytest

import corpus_pipeline
from ledgerhouse.sources.scratch import materialize
from tests.llm.support import create_documents_df, generate_text
from tests.support import rows_of

BENCHMARK_TEXT = generate_text(-9, 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60, 500), "en", f"src{doc_id % 20}")
    for doc_id in range(200)
]
TOXIC_DOCS = [
    (200 + i, f"{generate_text(200 + i, 60, 500)} zugwit", "en", "src0")
    for i in range(40)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[7][1].upper(), "de", None),
    CLEAN_DOCS[8],
    (302, " ", None, None),
    (None, CLEAN_DOCS[9][1], None, None),
]
CONTAMINATED_DOC = (400, f"{generate_text(400, 100)} {BENCHMARK_TEXT}", "en", "src1")
EDGE_CASE_DOCS = [
    (301, None, None, None),
    (None, generate_text(1000, 60), None, None),
    (500, generate_text(500, 3000), "en", "src3"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(
        spark,
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, *EDGE_CASE_DOCS],
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(230)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir, monkeypatch):
    outputs = [spark.read.parquet(f"{data_dir}/documents.parquet")]

    def capture_output(df):
        outputs.append(materialize(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", capture_output)
    tokens = corpus_pipeline.run(spark, data_dir)
    assert [df.columns for df in outputs[:-1]] == [outputs[0].columns] * 5
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        rows_of(df.select(df.columns[:4])) for df in outputs[:-1]
    )
    assert set(raw - non_toxic) == set(TOXIC_DOCS)
    assert set(non_toxic - deduplicated) == set(DUPLICATE_DOCS)
    assert set(deduplicated - decontaminated) == {CONTAMINATED_DOC}

    sampled_words, total_words = (
        sum(len((row[1] or "").split()) for row in docs)
        for docs in (mixed, decontaminated)
    )
    assert mixed <= decontaminated and 0.8 * total_words <= sampled_words <= total_words
    assert rows_of(tokens.select("doc_id")) == rows_of(outputs[-2].select("doc_id"))


@pytest.mark.parametrize(
    "stage",
    [pytest.param(stage, id=name) for name, stage in corpus_pipeline.PIPELINE_STAGES],
)
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert stage(spark, create_documents_df(spark, []), data_dir).collect() == []
