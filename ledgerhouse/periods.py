"""Date ranges, SQL date helpers and the default reporting calendar."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


def sql_date(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def _is_contiguous(days: Sequence[date]) -> bool:
    return bool(days) and len(days) == (days[-1] - days[0]).days + 1


def to_sql_date_array(days: Iterable[date]) -> str:
    """Return a SQL array expression of the sorted, deduplicated dates."""
    days = sorted(set(days))
    if _is_contiguous(days):
        return f"sequence({sql_date(days[0])}, {sql_date(days[-1])})"
    return f"CAST(array({', '.join(map(sql_date, days))}) AS array<date>)"


def build_date_predicate(column: str, days: Iterable[date]) -> str:
    """Build a SQL predicate that restricts `column` to `days` and supports partition pruning."""
    days = sorted(set(days))
    if _is_contiguous(days):
        return Period(days[0], days[-1]).holds(column)
    return f"{column} IN ({', '.join(map(sql_date, days))})" if days else "false"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as `2018-01-01..2018-03-31`, or a single ISO date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the reporting month preceding `report_date`, which must be the first day of a month."""
        if report_date.day != 1:
            raise ValueError(
                f"a report date must be the first day of a month, and {report_date} is not"
            )
        month_end = report_date - ONE_DAY
        return cls(month_end.replace(day=1), month_end)

    @property
    def eve(self) -> date:
        """The day before the period. Its closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def with_eve(self) -> Period:
        return Period(self.eve, self.last)

    @property
    def days(self) -> list[date]:
        return [
            self.first + offset * ONE_DAY
            for offset in range((self.last - self.first).days + 1)
        ]

    @property
    def month_ends(self) -> list[date]:
        return [day for day in self.days if (day + ONE_DAY).day == 1]

    @property
    def months(self) -> list[Period]:
        """The calendar months fully contained in the period."""
        return [
            Period(end.replace(day=1), end)
            for end in self.month_ends
            if end.replace(day=1) >= self.first
        ]

    def holds(self, column: str) -> str:
        """Build a SQL predicate that restricts `column` to the period."""
        return f"{column} BETWEEN {sql_date(self.first)} AND {sql_date(self.last)}"


# Date of the source system snapshot that provides the ledger's opening balances.
OPENING_DATE = date(2017, 12, 31)
FIRST_QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))
FIRST_REPORT_DATE = date(2018, 2, 1)
