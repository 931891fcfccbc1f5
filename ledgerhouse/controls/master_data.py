"""Data quality checks for the versioned master tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse import schemas
from ledgerhouse.functions.accounts import HAS_VALID_TYPE, LEDGER_ACCOUNT, chart_number
from ledgerhouse.operators.versions import (
    ACCOUNT_VERSION_COLUMNS,
    CHART_VERSION_COLUMNS,
    CURRENCY_VERSION_COLUMNS,
    RATE_VERSION_COLUMNS,
    VersionColumns,
    join_effective_version,
)
from ledgerhouse.sources.books import Books

_VERSIONED_TABLES = (
    (schemas.ACCOUNTS, ACCOUNT_VERSION_COLUMNS),
    (schemas.CURRENCIES, CURRENCY_VERSION_COLUMNS),
    (schemas.RATES, RATE_VERSION_COLUMNS),
    (schemas.CHART, CHART_VERSION_COLUMNS),
)

_ACCOUNT_RULES = {
    "bad_number": r"account_number NOT RLIKE r'^[0-9]{20}\z'",
    "bad_type": f"NOT ({HAS_VALID_TYPE})",
    "unknown_ledger": "chart_valid_to IS NULL",
    "type_mismatch": "chart_characteristic != char_type",
    "unknown_currency": "listed_valid_to IS NULL",
    "code_mismatch": "listed_currency_code != currency_code",
}


def version_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inverted date ranges, overlaps and gaps in the four versioned tables."""
    books = Books.from_folder(spark, data_dir)
    versions = reduce(
        DataFrame.unionByName,
        (
            books.table(spec).selectExpr(
                f"'{spec.name}' AS table_name",
                f"{version_columns.entity} AS entity_id",
                f"{version_columns.start} AS start_date",
                f"{version_columns.end} AS end_date",
            )
            for spec, version_columns in _VERSIONED_TABLES
        ),
    )
    valid_to_expr = f"if(end_date < start_date, NULL, {VersionColumns('entity_id', 'start_date', 'end_date').last_day})"
    preceding_window = "PARTITION BY table_name, entity_id ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    fault_expr = """CASE WHEN end_date < start_date THEN 'inverted'
                    WHEN uncovered_days < 0 THEN 'overlap'
                    WHEN uncovered_days > 0 THEN 'gap' END"""
    return (
        versions.selectExpr(
            "*",
            f"datediff(start_date, max({valid_to_expr}) OVER ({preceding_window})) - 1 AS uncovered_days",
        )
        .selectExpr("*", f"{fault_expr} AS fault")
        .filter("fault IS NOT NULL")
        .selectExpr(
            *versions.columns,
            "fault",
            "if(fault = 'gap', uncovered_days, NULL) AS gap_days",
        )
    )


def account_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account version's rule violations, using the chart and currencies as of its start date."""
    books = Books.from_folder(spark, data_dir)
    join_options = {"day": "data_actual_date", "how": "left"}
    accounts = join_effective_version(
        books.accounts,
        books.chart,
        CHART_VERSION_COLUMNS,
        ["characteristic"],
        entity=chart_number(LEDGER_ACCOUNT),
        prefix="chart_",
        **join_options,
    )
    accounts = join_effective_version(
        accounts,
        books.currencies,
        CURRENCY_VERSION_COLUMNS,
        ["currency_code"],
        prefix="listed_",
        **join_options,
    )
    violation_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in _ACCOUNT_RULES.items()
    )
    return accounts.selectExpr(
        "account_rk",
        "data_actual_date",
        f"explode(array_compact(array({violation_exprs}))) AS rule",
    )
