"""Convert CSV cells to typed values. Arguments and results are SQL expressions; invalid cells become null.

Spark's built-in casts are too permissive for accounting data: they parse `2018` as a date and accept non-ASCII
digits. Each conversion therefore validates the cell's format before casting.
"""

import re

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Date formats supported in extracts. A single D or M matches one or two digits.
DATE_LAYOUTS = ("D.M.YYYY", "YYYY-M-D", "D-M-YYYY", "YYYYMMDD", "M/D/YYYY")

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_FIELD_PATTERNS = {
    "YYYY": _YEAR_PATTERN,
    "MM": r"\d\d",
    "DD": r"\d\d",
    "M": r"\d\d?",
    "D": r"\d\d?",
}
_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
# Matches zero with any exponent, or a number with a negative exponent far beyond the decimal scale. Spark would
# reject the former as too large and expand the latter digit by digit.
_ZERO_OR_UNDERFLOW_PATTERN = r"^ *+[+-]?(?:[0.]++[eE]|[\d.]{1,900}+[eE]-0*+\d{4})"
_STRICT_PATTERNS = {
    "date": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "timestamp_ntz": rf"{_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?",
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
}


def _matches(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'^{pattern}\z'"


def _to_decimal(cell: str, data_type: str, padding: str = "") -> str:
    # Regex matching dominates the cost of parsing, so common number formats take a fast path with a single match.
    is_common_format = _matches(
        cell, rf"{padding}{_DECIMAL_PATTERN}(?:E-\d)?+{padding}"
    )
    has_exponent = _matches(cell, rf"{padding}{_DECIMAL_PATTERN}[eE][+-]?\d++{padding}")
    zero_if_underflow = f"if({cell} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}', '0', {cell})"
    return f"try_cast(CASE WHEN {is_common_format} THEN {cell} WHEN {has_exponent} THEN {zero_if_underflow} END AS {data_type})"


def _to_date(cell: str) -> str:
    """Parse a date by normalizing it to year-month-day with one regex. Groups for non-matching formats are empty."""
    field_regex = re.compile("|".join(_DATE_FIELD_PATTERNS))
    formats = "|".join(map(re.escape, DATE_LAYOUTS))
    pattern = field_regex.sub(
        lambda match: f"({_DATE_FIELD_PATTERNS[match[0]]})", formats
    )
    groups = list(enumerate(field_regex.findall(formats), start=1))
    replacement = "-".join(
        "".join(f"${group_no}" for group_no, name in groups if name[0] == letter)
        for letter in "YMD"
    )
    return rf"try_cast(nullif(regexp_replace({cell}, r'(?s)^(?:{pattern}|.*)\z', '{replacement}'), '--') AS date)"


def trim_to_null(cell: str) -> str:
    """Trim surrounding whitespace, returning null if the result is empty."""
    return f"nullif(btrim({cell}, '{WHITE_SPACE}'), '')"


def parse_lenient(cell: str, data_type: str) -> str:
    """Parse a trimmed extract cell as a date in any supported format, an integer (even `12.0`), a decimal or text."""
    if data_type == "date":
        return _to_date(cell)
    if data_type in ("int", "bigint"):
        is_integer = _matches(cell, r"[+-]?+\d++\.?+0*+")
        return f"if({is_integer}, try_cast(substring_index({cell}, '.', 1) AS {data_type}), NULL)"
    if data_type.startswith("decimal"):
        return _to_decimal(cell, data_type)
    return cell


def parse_strict(cell: str, data_type: str) -> str:
    """Parse a cell of an exported table. Strings are returned unchanged; other types allow surrounding spaces."""
    if data_type == "string":
        return cell
    if data_type.startswith("decimal"):
        return _to_decimal(cell, data_type, padding=" *+")
    if data_type in _STRICT_PATTERNS:
        return f"if({_matches(cell, f' *{_STRICT_PATTERNS[data_type]} *')}, try_cast({cell} AS {data_type}), NULL)"
    return f"try_cast({cell} AS {data_type})"
