"""SQL expressions for arithmetic on timestamps without a time zone.

Spark's `timestampdiff` and `date_trunc` convert such values through the session time zone, which shifts them
around daylight saving transitions. These functions avoid that conversion.
"""


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return f"CAST({end} - {start} AS decimal(20,6))"


def microseconds_between(start: str, end: str) -> str:
    return f"CAST({seconds_between(start, end)} * 1000000 AS bigint)"


def start_of_hour(timestamp: str) -> str:
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"


def minutes_since_epoch(timestamp: str) -> str:
    return f"(unix_date(CAST({timestamp} AS date)) * 1440L + hour({timestamp}) * 60 + minute({timestamp}))"
