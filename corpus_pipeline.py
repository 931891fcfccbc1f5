"""From raw documents to token files: drop toxic texts, near duplicates and benchmark leaks, mix, and tokenize.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. All stages except the last return complete rows of `docs` and preserve its columns, regardless
of their names. Every stage processes texts of any length without truncation, treats rows with a null id like any
other row, and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.llm.corpus import read_table
from ledgerhouse.llm.decontamination import drop_contaminated, find_contamination
from ledgerhouse.llm.mixing import CORPUS_MIXTURE_CONFIG, Mixture
from ledgerhouse.llm.runtime import store
from ledgerhouse.llm.simhash import deduplicate_by_group, cluster_by_simhash
from ledgerhouse.llm.token_files import tokenize_corpus
from ledgerhouse.llm.toxicity import drop_toxic, train_toxicity_model
from ledgerhouse.session import create_session

# Config key for the token file output directory. If unset, the files last only for the application's lifetime.
TOKEN_FOLDER_SETTING = "spark.ledgerhouse.llm.tokenFolder"
# Use a single epoch so that mixing doesn't reintroduce duplicates after deduplication.
MIXTURE_CONFIG = replace(CORPUS_MIXTURE_CONFIG, budget_share=0.8, max_epochs=1)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in `sf_dir` and drop the `docs` it classifies as toxic.

    Null and empty texts contain no toxic terms. Duplicate rows are either all kept or all dropped.
    """
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster.

    Null and blank texts form a single cluster. Duplicate rows are reduced to one, and id ties are broken by text hash.
    """
    return deduplicate_by_group(docs, cluster_by_simhash(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, matching the mixture weights as closely as the sources allow.

    A null language or source forms its own group. Null and empty texts don't count towards the word budget, and
    duplicate rows are sampled together.
    """
    return Mixture.of(docs, MIXTURE_CONFIG).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's location in them.

    A null or empty text is encoded as just the end-of-document token. Duplicate rows are all written.
    """
    return tokenize_corpus(docs, spark.conf.get(TOKEN_FOLDER_SETTING, None))


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, writing each stage's output to the checkpoint directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the token files, which all executors can reach"
    )
    args = parser.parse_args()
    token_index_df = run(
        create_session(settings={TOKEN_FOLDER_SETTING: args.output}), args.tables
    )
    token_index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
