"""Split CSV lines whose layout varies by file. Arguments and results are SQL expressions.

Spark's CSV reader supports one delimiter and one column order per read, and loses line numbers. Storing the layout
in columns instead lets a single scan parse thousands of files with different layouts.
"""

BYTE_ORDER_MARK = "\ufeff"
# Use a semicolon if the header contains one. Otherwise use the most frequent other delimiter, the first on a tie.
PREFERRED_DELIMITER = ";"
OTHER_DELIMITERS = (",", "\t", "|")


def strip_byte_order_mark(line: str) -> str:
    return f"if(startswith({line}, '{BYTE_ORDER_MARK}'), substring({line}, 2), {line})"


def detect_delimiter(header: str) -> str:
    """Detect a file's delimiter from its header."""
    length_without = {
        delimiter: f"length(replace({header}, '{delimiter}'))"
        for delimiter in OTHER_DELIMITERS
    }
    when_clauses = " ".join(
        f"WHEN {length} THEN '{delimiter}'"
        for delimiter, length in length_without.items()
    )
    most_frequent = (
        f"CASE least({', '.join(length_without.values())}) {when_clauses} END"
    )
    return f"if(contains({header}, '{PREFERRED_DELIMITER}'), '{PREFERRED_DELIMITER}', {most_frequent})"


def _escape_delimiter(delimiter: str) -> str:
    return rf"concat('\\', {delimiter})"


def split_raw_cells(line: str, delimiter: str = "','") -> str:
    """Split a line into raw cells, preserving quotes. Joining them with the delimiter reproduces the line."""
    escaped_delimiter = _escape_delimiter(delimiter)
    # Possessive quantifiers keep matching linear and avoid a stack overflow on long cells.
    cell_pattern = f"""concat({escaped_delimiter}, '((?:"[^"]*+"?+)*+[^', {escaped_delimiter}, ']*+)')"""
    return f"regexp_extract_all(concat({delimiter}, {line}), {cell_pattern}, 1)"


def unquote_cell(cell: str) -> str:
    """Strip the enclosing quotes from a raw cell and unescape doubled quotes."""
    unquoted = f"""regexp_replace({cell}, '^"((?:[^"]++|"")*+)"?', '$1')"""
    return f"""if(startswith({cell}, '"'), replace({unquoted}, '""', '"'), {cell})"""


def cells(line: str, delimiter: str = "','") -> str:
    """Split a line into unquoted cells. Lines without quotes, the common case, need only a plain split."""
    unquoted_cells = (
        f"transform({split_raw_cells(line, delimiter)}, cell -> {unquote_cell('cell')})"
    )
    return f"""if(contains({line}, '"'), {unquoted_cells}, split({line}, {_escape_delimiter(delimiter)}, -1))"""


def find_column_index(name: str, header_names: str) -> str:
    """Return the 0-based index of a column's last occurrence in the header, or null if it is missing."""
    return f"CAST(size({header_names}) - nullif(array_position(reverse({header_names}), '{name}'), 0) AS int)"
