"""Point-in-time operations on versioned (SCD Type 2) tables, where each version has a validity interval.

A version is *valid* from its start date to its end date, inclusive; a null end date is open-ended. Among an entity's
versions valid on a day, the one with the latest start is *effective*. These tables are keyed by entity and start
date, so an entity has at most one version per calendar day regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.periods import Period, sql_date


@dataclass(frozen=True)
class VersionColumns:
    """Column names for a versioned table's entity key and validity interval."""

    entity: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"

    @property
    def last_day(self) -> str:
        """SQL expression for the end date, defaulting to `date.max` for open-ended versions."""
        return f"coalesce({self.end}, {sql_date(date.max)})"


ACCOUNT_VERSION_COLUMNS = VersionColumns("account_rk")
CURRENCY_VERSION_COLUMNS = VersionColumns("currency_rk")
RATE_VERSION_COLUMNS = VersionColumns("currency_rk")
CHART_VERSION_COLUMNS = VersionColumns("ledger_account", "start_date", "end_date")


def filter_valid_on(
    versions: DataFrame, columns: VersionColumns, day: date
) -> DataFrame:
    """Return the versions valid on `day`, flagging each entity's effective version with `in_force`."""
    latest_start = f"max({columns.start}) OVER (PARTITION BY {columns.entity})"
    valid_versions = versions.filter(
        f"{sql_date(day)} BETWEEN {columns.start} AND {columns.last_day}"
    )
    return valid_versions.selectExpr(
        "*", f"{columns.start} = {latest_start} AS in_force"
    )


def build_effective_intervals(
    versions: DataFrame,
    columns: VersionColumns,
    attributes: Sequence[str],
    period: Period,
) -> DataFrame:
    """Flatten overlapping versions into non-overlapping intervals with the attributes effective in each.

    `attributes` are column names or aliased SQL expressions. The result contains the entity key, `valid_from`,
    `valid_to` and the attributes. A version interrupted by a shorter one becomes effective again when that one ends.
    Intervals are clipped to `period`, so an entity has at most one per day of the period.
    """
    period_start = sql_date(period.first)
    period_end = sql_date(period.last)
    bounds = f"greatest({columns.start}, {period_start}) AS since, least({columns.last_day}, {period_end}) + 1 AS until"
    version_struct = (
        f"struct({columns.start} AS rank, {bounds}, {', '.join(attributes)})"
    )
    effective = "slice(filter(versions, version -> version.since <= valid_from AND valid_from < version.until), 1, 1)"
    return (
        versions.filter(
            f"{columns.start} <= {period_end} AND ({columns.end} >= {period_start} OR {columns.end} IS NULL)"
        )
        .groupBy(columns.entity)
        .agg(expr(f"sort_array(collect_list({version_struct}), false) AS versions"))
        .selectExpr(
            "*", "sort_array(array_union(versions.since, versions.until)) AS changes"
        )
        .selectExpr(
            "*",
            "posexplode(slice(changes, 1, size(changes) - 1)) AS (position, valid_from)",
        )
        .selectExpr(
            columns.entity,
            "valid_from",
            "changes[position + 1] - 1 AS valid_to",
            f"inline({effective})",
        )
        .drop("rank", "since", "until")
    )


def join_effective_version(
    facts: DataFrame,
    versions: DataFrame,
    columns: VersionColumns,
    attributes: Sequence[str],
    *,
    day: str = "on_date",
    days: Sequence[date] = (),
    entity: str | None = None,
    how: str = "inner",
    prefix: str = "",
) -> DataFrame:
    """Add the attributes effective on each fact's date with a point-in-time join. Facts are never duplicated.

    `day` and `entity` are SQL expressions over `facts`; `entity` defaults to the versioned table's entity column. If
    the fact dates are passed as `days`, versions outside their range are not read. With `how="left"`, facts with no
    effective version are kept with null attributes. All added columns are prefixed with `prefix`, including
    `valid_to`, the last day of the effective interval.
    """
    period = Period(min(days, default=date.min), max(days, default=date.max))
    intervals = prepare_skew_join_lookup(
        build_effective_intervals(versions, columns, attributes, period)
    )
    intervals = intervals.toDF(
        "_entity", "_from", *(prefix + name for name in intervals.columns[2:])
    )
    join_condition = expr(
        f"{entity or columns.entity} = _entity AND {day} BETWEEN _from AND {prefix}valid_to"
    )
    return facts.join(intervals, join_condition, how).drop("_entity", "_from")
