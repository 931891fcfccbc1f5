"""Test PII detection against a regex reference. All addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhouse.llm.pii import (
    BASE_PII_KINDS,
    find_personal_data,
    find_spans,
    personal_data_report,
    redact,
    redact_personal_data,
)
from tests.llm.support import create_documents_df
from tests.support import assert_rows_equal


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted = "".join(
        str(digit * (1 + index % 2))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(weighted)) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@@..  -+(a0é𝒳٣",
    "1.",
    "255.",
    "256",
    "0001",
    "+1",
    "555-",
    "b.c",
    "4111 1111",
    "4111111111111111",
]


def reference_pii_spans(text):
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=20, max_size=80).map("".join))
def test_base_spans_match_regex_reference(text):
    assert [
        span for span in find_spans(text) if span[0] in BASE_PII_KINDS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (
            "to a.b@example.org. or 10.0.0.1, +1 (555) 010-0199.",
            "to [EMAIL]. or [IP], [PHONE].",
        ),
        ("ftp://ann:pw1@example.org/x", "ftp://[LOGIN]/x"),
        ("from 2001:db8::7334 on", "from [ADDRESS] on"),
        ("tel:555-0199 Phone: (555) 010 0199.", "tel:[TEL] Phone: [TEL]."),
        ("IBAN GB82 WEST 1234 5698 7654 32 OK", "IBAN [IBAN] OK"),
        ("SSN: 123-45-6789, account no. 40817810", "SSN: [SSN], account no. [ACCOUNT]"),
        ('auth_token = "0b96a8c8d79c" x', 'auth_token = "[SECRET]" x'),
    ],
)
def test_redacts_pii_by_format_and_context_keywords(text, redacted):
    assert redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "a token of thanks, password: forgotten, hotel 5550199, secret 12345678",
        "IBAN GB82 WEST 1234 5698 7654 33, ssn 000-12-3456, https://example.org/a",
        "at 12:30:45 std::abs(a[1::2]) me@localhost 4111 1111 1111 1112 300.1.1.1.1 tel",
        "9" * 100_000 + ".1.1.1",
    ],
    ids=["cues", "checksums", "shapes", "long"],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text) == []


def test_detection_and_redaction_handle_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "𝒳 a@b.cd"),
        (None, "𝒳 a@b.cd"),
        (3, "é" * 2_000_000 + "1.2.3.4"),
    ]
    documents = create_documents_df(spark, rows)
    spans_df = find_personal_data(documents)
    redacted_df = redact_personal_data(documents)
    assert spans_df.columns == redacted_df.columns == documents.columns
    assert_rows_equal(
        spans_df.selectExpr("size(spans)", "inline_outer(spans)"),
        [(0, None, None, None)] * 2
        + [(1, "email", 2, 8)] * 2
        + [(1, "ip", 2_000_000, 2_000_007)],
    )
    assert_rows_equal(
        redacted_df.selectExpr("right(text, 5)"),
        zip([None, "", "MAIL]", "MAIL]", "é[IP]"]),
    )
    assert find_personal_data(create_documents_df(spark, [])).count() == 0


def test_report_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in personal_data_report(spark, data_dir).collect():
        spans = reference_pii_spans(texts.pop(row.doc_id))
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_PII_KINDS
        ]
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
    assert not texts
