"""Tests for data mixing: hierarchical budgets against hand-computed values, per-leaf sampling against a full sort."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, shiftrightunsigned, xxhash64

from ledgerhouse.llm.mixing import (
    Mixture,
    MixtureConfig,
    allocate_leaf_budgets,
    source_mixture,
)
from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_rows_equal, rows_of

AVAILABLE_TOKENS = {
    "web/en/a": 1000,
    "web/en/b": 10,
    "web/de/a": 1000,
    "books/en/c": 30,
    "books/de/c": 20,
    "books/fr/c": 900,
}


@pytest.mark.parametrize(
    ("recipe", "budgets"),
    [
        # Unused budget is reallocated to siblings: web/en/b to web/en/a, and books/en and books/de to books/fr.
        (MixtureConfig(budget_tokens=400), [90, 10, 100, 30, 20, 150]),
        # Budget moves to web only when the whole books domain has a shortfall, here because French is excluded.
        (
            MixtureConfig({"fr": 0, "web/en": 4}, budget_tokens=400),
            [270, 10, 70, 30, 20, 0],
        ),
        (
            MixtureConfig({"web": 3}, budget_tokens=401, max_epochs=2),
            [130, 20, 151, 34, 33, 33],
        ),
        (
            MixtureConfig(budget_share=5, max_epochs=2),
            [2 * tokens for tokens in AVAILABLE_TOKENS.values()],
        ),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, recipe, budgets):
    rows = [(path.split("/"), tokens) for path, tokens in AVAILABLE_TOKENS.items()]
    plan_df = allocate_leaf_budgets(
        spark.createDataFrame(rows, "path array<string>, n_tokens long"), recipe
    )
    assert {"/".join(leaf.path): leaf.budget for leaf in plan_df.collect()} == dict(
        zip(AVAILABLE_TOKENS, budgets)
    )


def test_each_leaf_selects_shortest_shuffled_prefix_that_meets_budget(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 1 + doc_id % 9),
            "en",
            "hot" if doc_id % 5 else "rare",
        )
        for doc_id in range(2000)
    ]
    documents_df = create_documents_df(spark, rows)
    config = MixtureConfig(budget_share=0.9, max_epochs=3, seed=7)
    mixture = Mixture.of(documents_df, config)

    sort_keys = (
        shiftrightunsigned(xxhash64(lit(7), lit(epoch).cast("long"), "key"), 2)
        for epoch in range(3)
    )
    doc_sizes, expected = (
        mixture.sizes.withColumn("draws", array(*sort_keys)).collect(),
        [],
    )
    for leaf in mixture.plan.collect():
        cumulative_tokens = 0
        for epoch in range(3):
            for row in sorted(
                (row for row in doc_sizes if row.path == leaf.path),
                key=lambda row: row.draws[epoch],
            ):
                expected += [(row.key.doc_id, epoch)] * (
                    cumulative_tokens < leaf.budget
                )
                cumulative_tokens += row.n_tokens
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_rows_equal(mixture.selection().select("doc_id", "epoch"), expected)

    mixed_df = mixture.apply(documents_df.repartition(3))
    assert mixed_df.columns == documents_df.columns
    assert rows_of(mixed_df.select("doc_id", "text", "lang", "source")) == Counter(
        rows[doc_id] for doc_id, _ in expected
    )


def test_mixture_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", "en", None),
        (2, None, "en", None),
    ]
    rows += [(3, generate_text(3, 100_000), None, "s")]
    documents_df = create_documents_df(spark, [*rows, (4, " ", "wordless", "s")])
    assert_rows_equal(
        Mixture.of(documents_df, MixtureConfig())
        .apply(documents_df)
        .select("doc_id", "text", "lang", "source"),
        rows,
    )


def test_source_mixture_matches_domain_weights(spark, data_root):
    domain_totals = (
        source_mixture(spark, str(data_root / "sf0.1"))
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: tokens / sum(tokens for _, tokens in domain_totals)
        for domain, tokens in domain_totals
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.3, "forums": 0.2}, abs=0.01)


@pytest.mark.parametrize(
    "fault",
    [{"weights": {"en": -1}}, {"max_epochs": 0}, {"budget_share": float("nan")}],
)
def test_rejects_invalid_config(fault):
    with pytest.raises(ValueError):
        MixtureConfig(**fault)
