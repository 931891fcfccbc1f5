"""Test CSV line splitting and cell parsing. The malformed cells are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhouse.functions.cells import parse_lenient, parse_strict, trim_to_null
from ledgerhouse.functions.csv import (
    cells,
    detect_delimiter,
    find_column_index,
    split_raw_cells,
)
from ledgerhouse.schemas import MONEY, RATE
from tests.support import create_df

JANUARY_5 = date(2018, 1, 5)

LENIENT_PARSE_CASES = {
    "date": {
        **dict.fromkeys(
            [
                "05.01.2018",
                "5.1.2018",
                "2018-1-05",
                "05-01-2018",
                "20180105",
                "1/5/2018",
                "\xa05.1.2018\t",
            ],
            JANUARY_5,
        ),
        **dict.fromkeys(
            [
                "31.02.2018",
                "5.1.18",
                "2018115",
                "2018",
                "2018-01-05 00:00:00",
                "2018/01/05",
                "01.01.0000",
                "",
            ]
        ),
    },
    "bigint": {
        **dict.fromkeys(["12", "+12", "012", "12.0", "12.000", " 12 "], 12),
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["1e3", "1.5", "x", "null", "1_000", "١٢", "9223372036854775808", ".0"]
        ),
    },
    "int": {"2147483647": 2**31 - 1, "2147483648": None},
    MONEY: {
        "1e3": 1000,
        "-.5": Decimal("-0.5"),
        "0.000000005": Decimal("1e-8"),
        "-0.000000005": Decimal("-1e-8"),
        "1." + "3" * 60: Decimal("1.33333333"),
        **dict.fromkeys(["0E-8", "0e50", "1e-999999999", "1e-99999999999"], 0),
        **dict.fromkeys(
            ["1,5", "1d", "nan", "inf", "1 000", "1e15", "1e999999999", ".", "e1"]
        ),
    },
    RATE: {"999999.99999999": Decimal("999999.99999999"), "999999.999999995": None},
    "string": {"\ta b\u3000": "a b", "null": "null", "007": "007", " \xa0 ": None},
}

STRICT_PARSE_CASES = {
    "date": {
        " 2018-01-05 ": JANUARY_5,
        **dict.fromkeys(
            ["2018-1-5", "05.01.2018", "2018-02-30", "\t2018-01-05", "2018-01-05\n"]
        ),
    },
    "timestamp_ntz": {
        "2018-03-11 02:30:00.000001": datetime(2018, 3, 11, 2, 30, 0, 1),
        "2018-03-11": None,
    },
    "bigint": {" 12": 12, "12.0": None},
    MONEY: {
        " 0E-8 ": 0,
        "1.5e1": 15,
        **dict.fromkeys([" ", "1,5", "\xa01", "MODIFIED_123456"]),
    },
    "string": {" a ": " a "},
}


def evaluate_expression(spark, sql, texts):
    return dict(
        create_df(spark, {"text": "string"}, [(text,) for text in texts])
        .selectExpr("text", sql)
        .collect()
    )


@pytest.mark.parametrize("kind", LENIENT_PARSE_CASES)
def test_lenient_parsing_of_extract_cells(spark, kind):
    assert (
        evaluate_expression(
            spark, parse_lenient(trim_to_null("text"), kind), LENIENT_PARSE_CASES[kind]
        )
        == LENIENT_PARSE_CASES[kind]
    )


@pytest.mark.parametrize("kind", STRICT_PARSE_CASES)
def test_strict_parsing_of_export_cells(spark, kind):
    assert (
        evaluate_expression(spark, parse_strict("text", kind), STRICT_PARSE_CASES[kind])
        == STRICT_PARSE_CASES[kind]
    )


def test_detect_delimiter_prefers_semicolon_then_most_frequent(spark):
    headers = {
        "a,b,c;d": ";",
        "a\tb\tc,d": "\t",
        "a|b": "|",
        "a|b\tc": "\t",
        "a|b,c": ",",
        "a": ",",
    }
    assert evaluate_expression(spark, detect_delimiter("text"), headers) == headers


def test_duplicate_column_name_resolves_to_last_index(spark):
    headers = {"a,b": 0, "a,b,a": 2, "A, a": None}
    assert (
        evaluate_expression(spark, find_column_index("a", cells("text")), headers)
        == headers
    )


def test_long_quoted_cell_is_not_truncated(spark):
    line = '1,"' + 'a,""' * 100_000 + '",2'
    assert evaluate_expression(spark, cells("text"), [line])[line] == [
        "1",
        'a,"' * 100_000,
        "2",
    ]


TEXT_STRATEGY = st.text('a ;,|\t"\\ё', max_size=6)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(";,|\t"), st.lists(TEXT_STRATEGY, min_size=1, max_size=5)
        ),
        min_size=20,
        max_size=40,
    )
)
def test_cells_round_trip_through_csv_writer(spark, records):
    def serialize_record(delimiter, values):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerow(values)
        return buffer.getvalue().removesuffix("\r\n"), delimiter

    lines = create_df(
        spark,
        {"line": "string", "delimiter": "string"},
        [serialize_record(*record) for record in records],
    )
    assert [
        row[0] for row in lines.selectExpr(cells("line", "delimiter")).collect()
    ] == [values for _, values in records]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('a,"', max_size=9), min_size=30, max_size=50))
def test_split_raw_cells_is_lossless_with_malformed_quotes(spark, lines):
    assert evaluate_expression(
        spark, f"array_join({split_raw_cells('text')}, ',')", lines
    ) == {line: line for line in lines}
