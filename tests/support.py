"""Test helpers for building small tables from literal rows and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.definitions import build_definition_sql
from ledgerhouse.functions.accounts import ASSET
from ledgerhouse.schemas import (
    DETAIL_TABLES,
    MONEY,
    POSTING_FEED,
    RATE,
    RUN_LOG,
    WIDE_MONEY,
    ddl,
)
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.text_files import EXTRACT_LINES, OFFICE_LINES, REPORT_LINES

INPUT_TABLES = (
    *DETAIL_TABLES,
    EXTRACT_LINES,
    OFFICE_LINES,
    REPORT_LINES,
    POSTING_FEED,
    RUN_LOG,
)

_TYPES = {
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "double": (pa.float64(), float),
    "boolean": (pa.bool_(), lambda text: text == "True"),
    "string": (pa.string(), str),
    MONEY: (pa.decimal128(23, 8), Decimal),
    WIDE_MONEY: (pa.decimal128(38, 8), Decimal),
    RATE: (pa.decimal128(14, 8), Decimal),
}


def _typed(dtypes: Iterable[str], row: tuple) -> tuple:
    """Cast each value to its column type, so dates and amounts can be given as strings."""
    return tuple(
        None if value is None else _TYPES[dtype][1](str(value))
        for dtype, value in zip(dtypes, row, strict=True)
    )


def create_arrow_table(columns: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema([(name, _TYPES[dtype][0]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [dict(zip(columns, _typed(columns.values(), row))) for row in rows], schema
    )


def create_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows), ddl(columns))


def create_books(spark: SparkSession, **tables: list[tuple]) -> Books:
    """Create Books from rows keyed by table name. Omitted tables are empty."""
    return Books(
        lambda spec: create_df(spark, spec.loaded_columns, tables.get(spec.name, []))
    )


def write_input_tables(directory: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are empty."""
    directory.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(spec.loaded_columns, tables.get(spec.name, [])),
            directory / f"{spec.name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def account(
    rk,
    char_type=ASSET,
    *,
    start="2017-01-01",
    end="2018-12-31",
    ledger="30102",
    currency=1,
    code="643",
):
    return (start, end, rk, f"{ledger}{code}{rk:012d}", char_type, currency, code)


def rows_of(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    dtypes = [dtype for _, dtype in df.dtypes]
    assert rows_of(df) == Counter(_typed(dtypes, row) for row in expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
            spec.name
        )
    return connection


def assert_matches_sql_definition(
    result: pa.Table, job_name: str, data_dir: str
) -> None:
    """Assert that the schema and rows match the job's SQL definition. Doubles are compared with a tolerance."""
    connection = connect_duckdb(data_dir)
    actual = connection.from_arrow(result)
    expected = connection.sql(build_definition_sql(job_name))
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    sort_keys = ", ".join(
        f'"{column}"'
        for column, dtype in zip(actual.columns, actual.types)
        if dtype != "DOUBLE"
    )
    assert actual.order(sort_keys).fetchall() == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in expected.order(sort_keys).fetchall()
    ]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
