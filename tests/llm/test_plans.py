"""Test the query plan properties that let corpus operators scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgerhouse.llm.chat import build_chatml_template, format_conversations
from ledgerhouse.llm.corpus import document_key, read_table
from ledgerhouse.llm.decontamination import benchmark_overlap
from ledgerhouse.llm.language import train_language_model
from ledgerhouse.llm.mixing import Mixture, MixtureConfig, source_mixture
from ledgerhouse.llm.pii import personal_data_report, redact_personal_data
from ledgerhouse.llm.simhash import deduplicate_by_group
from tests.support import assert_rows_equal, get_executed_plan, settings


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def get_final_plan(df):
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [benchmark_overlap, source_mixture])
def test_native_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, data_dir, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_final_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_final_plan(job(spark, data_dir)))
    assert len(plans) > 2 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", "".join(plans)
    )


def test_applying_mixture_does_not_shuffle_documents(spark, data_dir):
    documents = read_table(spark, data_dir, "documents")
    assert "ShuffleQueryStage" not in get_final_plan(
        Mixture.of(documents, MixtureConfig(budget_share=0.5)).apply(documents)
    )


def test_deduplication_shuffles_each_join_side_once(spark, data_dir):
    documents = read_table(spark, data_dir, "documents")
    groups = documents.withColumn("key", document_key(documents)).selectExpr(
        "*", "0 AS component_id", "0 AS group"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_final_plan(deduplicate_by_group(documents, groups)).count(
                "ShuffleQueryStage"
            )
            == 2
        )


def test_pii_report_scans_text_once_for_all_columns(spark, data_dir):
    assert get_final_plan(personal_data_report(spark, data_dir)).count("apply(") == 1


def test_invalid_utf8_is_replaced_without_error(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT concat(string(x'ff'), ' a@b.cd') AS text")
    assert_rows_equal(
        redact_personal_data(invalid_df), [("\N{REPLACEMENT CHARACTER} [EMAIL]",)]
    )
    assert train_language_model(
        invalid_df.selectExpr("text", "'en' AS lang")
    ).languages == ("en",)
    turns = invalid_df.selectExpr("1 AS conv_id", "0 AS turn", "'user' AS role", "text")
    assert (
        "\N{REPLACEMENT CHARACTER} a@b.cd"
        in format_conversations(turns, build_chatml_template()).first().text
    )
