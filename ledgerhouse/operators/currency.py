"""Daily exchange rate lookups.

A currency's daily rate is the `reduced_cource` of its effective version. If there is no such version or the value
is null, the rate defaults to 1, which is correct for roubles. `rate_missing` flags these days so that real gaps can
be reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.operators.versions import RATE_VERSION_COLUMNS
from ledgerhouse.periods import to_sql_date_array
from ledgerhouse.schemas import RATE

DEFAULT_RATE = Decimal(1)


def get_daily_rates(
    rates: DataFrame, days: Sequence[date], scope: Sequence[str] = ()
) -> DataFrame:
    """Return the effective `rate` per `currency_rk` and `on_date` for `days`, omitting missing or null rates."""
    valid_days = f"filter({to_sql_date_array(days)}, day -> day BETWEEN {RATE_VERSION_COLUMNS.start} AND {RATE_VERSION_COLUMNS.last_day})"
    return (
        rates.selectExpr("*", f"explode({valid_days}) AS on_date")
        .groupBy(*scope, "currency_rk", "on_date")
        .agg(expr(f"max_by(reduced_cource, {RATE_VERSION_COLUMNS.start}) AS rate"))
        .filter("rate IS NOT NULL")
    )


def with_rate(
    facts: DataFrame,
    rates_by_day: DataFrame,
    default_rate: Decimal = DEFAULT_RATE,
    *,
    day: str = "on_date",
    currency: str = "currency_rk",
    name: str = "rate",
) -> DataFrame:
    """Left join the output of `get_daily_rates` onto `facts`, adding the columns `<name>` and `<name>_missing`."""
    fact_column_by_key = {"currency_rk": currency, "on_date": day}
    rate_columns = rates_by_day.columns
    lookup = prepare_skew_join_lookup(rates_by_day).toDF(
        *(f"_{column}" for column in rate_columns)
    )
    join_condition = " AND ".join(
        f"{fact_column_by_key.get(key, key)} = _{key}"
        for key in rate_columns
        if key != "rate"
    )
    return facts.join(lookup, expr(join_condition), "left").selectExpr(
        *facts.columns,
        f"coalesce(_rate, CAST({default_rate:f} AS {RATE})) AS {name}",
        f"_rate IS NULL AS {name}_missing",
    )
