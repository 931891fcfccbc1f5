"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerhouse.definitions import build_definition_sql
from ledgerhouse.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "words",
    "start",
    "spans",
    "path",
    "draw",
    "node",
    "group",
    "epoch",
    "verdict",
    "row",
    "a.b",
)
EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "one", "Ünï 𝒳 İ\x00ß\x1c", "x" * 100_000]


def generate_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a materialized DataFrame from the rows, with extra columns to test for name collisions."""
    df = spark.createDataFrame(list(rows), schema)
    return materialize(
        df.withColumns(
            {
                name: lit("x")
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            }
        )
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples. The last two fields default to null."""
    return table(spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows])


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids to the texts and append edge-case texts, a duplicate row, a reused id and rows with null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 50)]))
    return [
        *rows,
        rows[-1],
        (0, generate_text(-2, 50)),
        (None, texts[0]),
        (None, generate_text(-3, 50)),
        (None, None),
    ]


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def assert_matches_reference(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(build_definition_sql(query_name))
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
