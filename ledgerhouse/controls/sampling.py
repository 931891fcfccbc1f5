"""Monetary-unit sampling for audits: every rouble has equal weight, so larger postings are selected more often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.marts.lookups import convert_postings_to_roubles
from ledgerhouse.operators.ordering import with_running_totals
from ledgerhouse.schemas import POSTINGS, WIDE_MONEY
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize

SAMPLING_INTERVAL = 1_000_000


def audit_sample(
    spark: SparkSession, data_dir: str, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Select the postings at which the running total of positive credits crosses a multiple of `interval` roubles.

    Postings are ordered by their own columns, so the sample is reproducible.
    """
    converted_postings = convert_postings_to_roubles(
        Books.from_folder(spark, data_dir), sides=["credit"]
    )
    population = materialize(
        converted_postings.filter("credit_amount_rub > 0").select(
            *POSTINGS.columns, "credit_amount_rub"
        )
    )
    nulls_last_order = [
        sort_key for name in POSTINGS.columns for sort_key in (f"isnull({name})", name)
    ]
    items = with_running_totals(
        population, [], nulls_last_order, {"item_no": "1", "total": "credit_amount_rub"}
    )

    def count_sampling_points(total: str) -> str:
        return f"floor({total}) DIV {int(interval)}"

    hits_expr = f"{count_sampling_points('total')} - {count_sampling_points('total - credit_amount_rub')}"
    cumulative_expr = f"CAST(total AS {WIDE_MONEY}) AS cumulative_rub"
    return items.selectExpr(
        "item_no", *population.columns, cumulative_expr, f"{hits_expr} AS hits"
    ).filter("hits > 0")
