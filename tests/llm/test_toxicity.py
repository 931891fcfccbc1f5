"""Test the toxicity model on held-out labels. The slur and the group in these texts are fictional."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerhouse.llm.toxicity import (
    FactorizationMachine,
    TrainingConfig,
    drop_toxic,
    hashed_terms,
    score_toxicity,
    toxicity_scores,
    train_toxicity_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text, table


def create_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def test_hashed_terms_ignore_case_punctuation_word_order_and_adjacent_rows():
    texts = [
        "Blorpish, ÉTÉ!",
        "",
        "été blorpish",
        None,
        "blorping",
        "été été blorpish été",
    ]
    original, empty, reordered, null, inflected, repeated = hashed_terms(
        pa.array(texts)
    ).to_pylist()
    assert original == reordered and len(original) == 6 and empty == null == []
    assert set(repeated) > set(original) and len(repeated) == 7
    assert len(set(original) & set(inflected)) == 3


def test_factorization_machine_counts_each_pairwise_interaction_once():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.arange(5), -1.0, rng.normal(size=5), rng.normal(size=(5, 3))
    )
    interaction_sum = sum(
        model.vectors[a] @ model.vectors[b] for a, b in [(0, 2), (0, 3), (2, 3)]
    )
    logits = np.array(
        [
            -1,
            -1 + model.weights[[0, 2, 3]].sum() + interaction_sum / 3**0.5,
            -1 + model.weights[4],
            -1,
        ]
    )
    probabilities, _ = model.forward(np.array([0, 2, 3, 4]), np.array([0, 3, 1, 0]))
    assert probabilities == pytest.approx(1 / (1 + np.exp(-logits)))


def test_learns_interactions_that_are_not_linearly_separable(spark):
    toxic = ["zug mib", "vop kel"]
    non_toxic = ["zug kel", "vop mib", "zug", "vop", "mib", "kel", ""]
    pairs = random.Random(0).choices(toxic + non_toxic, k=3000)
    documents = create_documents_df(
        spark,
        [
            (doc_id, f"{pair} {generate_text(doc_id, 6, 99)}")
            for doc_id, pair in enumerate(pairs)
        ],
    )
    label_rows = [(doc_id, int(pair in toxic)) for doc_id, pair in enumerate(pairs)]
    labels = create_labels_df(
        spark, [*label_rows, label_rows[0], (None, 1), (1, None), (2, 7), (-5, 1)]
    )
    model = train_toxicity_model(
        documents, labels, TrainingConfig(examples_per_class=1500)
    )

    texts = [
        *toxic,
        f"zug {'unknown ' * 100_000} mib",
        *non_toxic,
        *EDGE_CASE_TEXTS,
        None,
    ]
    test_df = create_documents_df(
        spark, [(None, text) for text in texts]
    ).withColumnRenamed("source", "score")
    scored_df = score_toxicity(test_df, model)
    filtered_df = drop_toxic(test_df, model)
    assert scored_df.columns == filtered_df.columns == test_df.columns
    assert {row.text for row in scored_df.collect() if row.score >= 0.5} == set(
        texts[:3]
    )
    assert filtered_df.count() == len(texts) - 3


def test_learns_pairs_of_low_ranked_terms_in_large_vocabulary(spark):
    toxic = ["zug mib", "vop kel"]
    non_toxic = ["zug kel", "vop mib"]
    pairs = (toxic + non_toxic) * 1000
    texts = [
        f"{pair} {generate_text(doc_id, 6, 10_000)}"
        for doc_id, pair in enumerate(pairs)
    ]
    assert (
        len(hashed_terms(pa.array(texts)).values.unique())
        > 3 * TrainingConfig().max_terms
    )
    labels = create_labels_df(
        spark,
        [(doc_id, int(pair in toxic)) for doc_id, pair in enumerate(pairs[:3600])],
    )
    model = train_toxicity_model(create_documents_df(spark, enumerate(texts)), labels)

    assert not np.isin(hashed_terms(pa.array(toxic)).values, model.terms).any()
    predicted = model.scores(pa.array(texts[3600:])).to_numpy() >= 0.5
    assert (predicted == np.isin(pairs[3600:], toxic)).sum() >= 392


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_flags_no_documents_without_positive_labels(spark, marks):
    documents = create_documents_df(spark, [(1, "fine"), (2, None)])
    model = train_toxicity_model(documents, create_labels_df(spark, marks))
    assert drop_toxic(documents, model).count() == 2
    assert score_toxicity(documents.limit(0), model).count() == 0


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    true_positives, actual_positives, predicted_positives = (
        scores.filter("held_out")
        .selectExpr("sum(toxic * predicted)", "sum(toxic)", "sum(predicted)")
        .first()
    )
    assert (
        true_positives >= 0.85 * actual_positives
        and true_positives >= 0.95 * predicted_positives
    )
