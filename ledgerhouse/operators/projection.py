"""Projections that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_computed_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Add aliased SQL expressions as columns, preventing downstream filters from re-evaluating them.

    Predicate pushdown inlines a column's expression at every reference in the filter, which can mean splitting
    the same CSV line dozens of times. Wrapping the expressions in a generator blocks the pushdown.
    """
    return rows.selectExpr("*", f"inline(array(struct({', '.join(columns)})))")
