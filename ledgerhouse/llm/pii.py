"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, plus signs, URL schemes and keywords. A small parser
then expands each anchor to the boundaries of its candidate and validates it. Parsers never revisit consumed text,
so candidates of one kind don't overlap, invalid candidates are not retried, and the scan runs in linear time.
"""

from __future__ import annotations

import ipaddress
import string
from collections.abc import Callable, Container
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.llm.corpus import read_table
from ledgerhouse.llm.runtime import make_text_udf

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | set(" ().-")
_URL_USERINFO_CHARS = _ALPHANUMERIC | set("-._~%!$&*+=:")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_IBAN_CHARS = frozenset(string.ascii_uppercase) | _DIGITS
_SECRET_CHARS = _ALPHANUMERIC | set("_-+/=!@#$%^&*")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")


class Candidate(NamedTuple):
    """The span consumed by a parser, and whether it is a valid PII match."""

    start: int
    end: int
    valid: bool


def _scan_forward(text: str, at: int, allowed: Container[str]) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _scan_backward(text: str, at: int, allowed: Container[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _scan_groups(
    text: str, at: int, allowed: Container[str], separators: str, most: int = -1
) -> tuple[list[str], int]:
    """Return the groups of allowed characters starting at `at`, delimited by single separators, and their end offset."""
    groups, end = [], at
    while len(groups) != most and (stop := _scan_forward(text, at, allowed)) > at:
        groups.append(text[at:stop])
        end, at = stop, stop + 1
        if stop == len(text) or text[stop] not in separators:
            break
    return groups, end


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _parse_email(text: str, start: int, end: int, floor: int) -> Candidate:
    span_start = _scan_backward(text, start, _EMAIL_LOCAL_CHARS, floor)
    labels, span_end = _scan_groups(text, end, _HOST_LABEL_CHARS, ".")
    return (
        Candidate(span_start, span_end, True)
        if span_start < start and len(labels) > 1
        else Candidate(start, end, False)
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> Candidate:
    octets, span_end = _scan_groups(text, start, _DIGITS, ".", most=4)
    # Four significant digits already exceed 255, so there is no need to parse more.
    return Candidate(
        start,
        span_end,
        len(octets) == 4
        and all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> Candidate:
    groups, span_end = _scan_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return Candidate(start, span_end, 13 <= len(digits) <= 19 and passes_luhn(digits))


def _scan_phone_digits(text: str, at: int) -> tuple[int, int]:
    """Scan the phone number starting at `at` and return the offset after its last digit and its digit count."""
    number = text[at : _scan_forward(text, at, _PHONE_CHARS)].rstrip(" ().-")
    return at + len(number), sum(character in _DIGITS for character in number)


def _parse_international_phone(
    text: str, start: int, end: int, floor: int
) -> Candidate:
    span_end, n_digits = _scan_phone_digits(text, start + 1)
    return Candidate(start, span_end, 9 <= n_digits <= 15)


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> Candidate:
    span_end = _scan_forward(text, end, _URL_USERINFO_CHARS)
    return Candidate(end, span_end, span_end > end and text.startswith("@", span_end))


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    span_start = _scan_backward(text, start, _IPV6_CHARS, floor)
    span_end = _scan_forward(text, end, _IPV6_CHARS)
    address = text[span_start:span_end]
    # Matches with fewer than three groups, or inside a longer word, are usually times, slices or namespaces.
    if (
        sum(map(bool, address.split(":"))) < 3
        or text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    ):
        return Candidate(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return Candidate(span_start, span_end, False)
    return Candidate(span_start, span_end, True)


def _parse_local_phone(text: str, at: int) -> Candidate:
    span_end, n_digits = _scan_phone_digits(text, at)
    return Candidate(at, span_end, 7 <= n_digits <= 15)


def _parse_iban(text: str, at: int) -> Candidate:
    """Match the longest run of groups that passes the ISO 13616 checksum, so that a trailing word is excluded."""
    groups, length = _scan_groups(text[at : at + 44], 0, _IBAN_CHARS, " ")
    while len(iban := "".join(groups)) >= 15:
        if len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return Candidate(at, at + length, True)
        length -= len(groups.pop()) + 1
    return Candidate(at, at, False)


def _parse_ssn(text: str, at: int) -> Candidate:
    groups, span_end = _scan_groups(text, at, _DIGITS, " -", most=3)
    digits = "".join(groups)
    is_issuable = (
        digits[:3] not in ("000", "666")
        and digits[:1] != "9"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )
    return Candidate(
        at, span_end, list(map(len, groups)) in ([9], [3, 2, 4]) and is_issuable
    )


def _parse_account_number(text: str, at: int) -> Candidate:
    groups, span_end = _scan_groups(text, at, _DIGITS, " -")
    return Candidate(at, span_end, 6 <= sum(map(len, groups)) <= 34)


def _parse_secret(text: str, at: int) -> Candidate:
    span_end = _scan_forward(text, at, _SECRET_CHARS)
    is_assignment = not {":", "="}.isdisjoint(
        text[_scan_backward(text, at, _KEYWORD_SEPARATORS, 0) : at]
    )
    return Candidate(
        at,
        span_end,
        is_assignment
        and span_end - at >= 8
        and not _DIGITS.isdisjoint(text[at:span_end]),
    )


class PiiDetector(NamedTuple):
    """Anchors and parser for one PII kind. The parser takes (text, anchor start, anchor end, end of consumed text)."""

    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], Candidate]


def _make_keyword_detector(
    parse_value: Callable[[str, int], Candidate], *keywords: str
) -> PiiDetector:
    """Build a detector for values that follow a standalone keyword."""

    def parse(text: str, start: int, end: int, floor: int) -> Candidate:
        value_start = _scan_forward(text, end, _KEYWORD_SEPARATORS)
        if value_start == end or text[start - 1 : start].isalnum():
            return Candidate(start, start, False)
        return parse_value(text, value_start)

    variants = {
        variant
        for word in keywords
        for variant in (word, word.capitalize(), word.title(), word.upper())
    }
    return PiiDetector(tuple(sorted(variants)), parse)


# Kinds detectable by format alone come first; the others require a scheme or a keyword.
BASE_PII_KINDS = ("email", "ip", "card", "phone")
PII_DETECTORS = {
    "email": PiiDetector(("@",), _parse_email),
    "ip": PiiDetector(tuple(string.digits), _parse_ipv4),
    "card": PiiDetector(tuple(string.digits), _parse_card),
    "phone": PiiDetector(
        tuple(f"+{digit}" for digit in string.digits), _parse_international_phone
    ),
    "login": PiiDetector(("://",), _parse_url_credentials),
    "address": PiiDetector(
        ("::", *(f":{digit}" for digit in string.hexdigits)), _parse_ipv6
    ),
    "tel": _make_keyword_detector(
        _parse_local_phone, "tel", "telephone", "phone", "mobile", "fax"
    ),
    "iban": _make_keyword_detector(_parse_iban, "iban"),
    "ssn": _make_keyword_detector(_parse_ssn, "ssn", "social security number"),
    "account": _make_keyword_detector(
        _parse_account_number, "account number", "account no", "acct", "a/c"
    ),
    "secret": _make_keyword_detector(
        _parse_secret,
        "password",
        "passwd",
        "secret",
        "token",
        "api_key",
        "api key",
        "apikey",
    ),
}

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {
        anchor for detector in PII_DETECTORS.values() for anchor in detector.anchors
    }:
        parsers = [
            (index, detector.parse)
            for index, detector in enumerate(PII_DETECTORS.values())
            if anchor in detector.anchors
        ]
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Return PII spans (kind, start, end) in code points, end exclusive, in `PII_DETECTORS` order and then by start."""
    consumed, spans = [0] * len(PII_DETECTORS), []
    for last_pos, (length, parsers) in _build_anchor_automaton().iter(text):
        start = last_pos + 1 - length
        for index, parse in parsers:
            if start >= consumed[index]:
                span_start, consumed[index], valid = parse(
                    text, start, last_pos + 1, consumed[index]
                )
                if valid:
                    spans.append((index, span_start, consumed[index]))
    kinds = list(PII_DETECTORS)
    return [(kinds[index], start, end) for index, start, end in sorted(spans)]


def redact(text: str) -> str:
    """Replace each PII span with `[KIND]`. Overlapping spans are merged and labelled with the kind of the first."""
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add `spans`, an array of the PII matches (kind, start, end) in `text`. Null or empty text gives an empty array.

    An existing `spans` column is replaced; other columns and duplicate rows are preserved. Different kinds may overlap.
    Texts are scanned in full regardless of length, and empty input produces empty output.
    """

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text or "") for text in texts.to_pylist()], _SPANS_TYPE
        )

    spans_udf = make_text_udf(
        documents.sparkSession,
        find_batch_spans,
        "array<struct<kind: string, start: int, end: int>>",
    )
    return documents.withColumn("spans", spans_udf("text"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace PII in `text` with `[KIND]` placeholders, preserving all rows and columns. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact(text) for text in texts.to_pylist()], pa.string()
        )

    return documents.withColumn(
        "text", make_text_udf(documents.sparkSession, redact_batch, "string")("text")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a span digest for each document's emails, IPv4 addresses, cards and phones, plus all its spans."""

    def format_spans_expr(kinds: tuple[str, ...]) -> str:
        filtered_spans = f"filter(spans, s -> s.kind IN {kinds})"
        return f"array_join(transform({filtered_spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_PII_KINDS
        ),
        f"sha2({format_spans_expr(BASE_PII_KINDS)}, 256) AS base_sha256",
        f"{format_spans_expr(tuple(PII_DETECTORS))} AS spans",
    )
