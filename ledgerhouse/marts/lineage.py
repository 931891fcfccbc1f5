"""Detect stale mart partitions by fingerprinting their inputs.

Every daily partition is published with a fingerprint of all its input versions. It is *current* while that matches
the fingerprint a new build would produce. A load, merge, truncation or import changes a detail table's version,
which invalidates exactly the partitions and reports that depend on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate

from ledgerhouse.errors import StaleInputsError
from ledgerhouse.periods import Period
from ledgerhouse.schemas import (
    ACCOUNTS,
    CHART,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER_MART,
)
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.warehouse import Warehouse


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _get_valuation_inputs(books: Books) -> tuple:
    return (
        books.version(ACCOUNTS),
        books.version(RATES),
        f"{books.conventions.default_rate:.8f}",
    )


def fingerprint_turnover_inputs(books: Books, days: Iterable[date]) -> dict[date, str]:
    return {
        day: _digest(books.version(POSTINGS, day), _get_valuation_inputs(books))
        for day in days
    }


def fingerprint_corrected_balance_inputs(
    books: Books, opening_date: date, last_day: date
) -> dict[date, str]:
    """Fingerprint each day from the opening date on, chaining the previous day's fingerprint with its postings."""
    days = Period(opening_date, last_day).days
    seed = _digest(
        opening_date,
        books.version(SNAPSHOTS, opening_date),
        _get_valuation_inputs(books),
    )
    return dict(
        zip(
            days,
            accumulate(
                fingerprint_turnover_inputs(books, days[1:]).values(),
                _digest,
                initial=seed,
            ),
        )
    )


def fingerprint_balance_inputs(
    books: Books, warehouse: Warehouse, opening_date: date, last_day: date
) -> dict[date, str]:
    """Fingerprint standard balance inputs, including stored turnover: late postings change it but not the books."""
    turnover_versions = warehouse.table(TURNOVER_MART).versions()
    days, (seed, *fingerprints) = zip(
        *fingerprint_corrected_balance_inputs(books, opening_date, last_day).items()
    )
    daily_inputs = (
        (fingerprint, turnover_versions.get(str(day)))
        for day, fingerprint in zip(days[1:], fingerprints)
    )
    return dict(zip(days, accumulate(daily_inputs, _digest, initial=seed)))


def fingerprint_report_inputs(
    books: Books, months: Iterable[Period], balance_fingerprints: Mapping[date, str]
) -> dict[date, str]:
    """Return report fingerprints keyed by each month's first day, given the result of `fingerprint_balance_inputs`."""
    label_inputs = books.version(CHART), sorted(books.conventions.rouble_codes)
    return {
        month.first: _digest(balance_fingerprints[month.last], label_inputs)
        for month in months
    }


def find_stale_days(mart: Table, fingerprints: Mapping[date, str]) -> list[date]:
    """Return the days in `fingerprints` whose partitions are missing or were built from different inputs."""
    built_from = {
        name: partition.built_from
        for name, partition in mart.manifest().partitions.items()
    }
    return sorted(
        day
        for day, fingerprint in fingerprints.items()
        if built_from.get(str(day)) != fingerprint
    )


def require_current(mart: Table, fingerprints: Mapping[date, str]) -> None:
    if stale_days := find_stale_days(mart, fingerprints):
        state = "is outdated" if stale_days[0] in mart.days() else "has not been built"
        raise StaleInputsError(
            f"{mart.spec.name} {state} for {stale_days[0]}; a close builds all that is needed"
        )
