"""Running balances rounded to cents after every movement, computed with windows instead of a loop over days.

The two simpler approaches are inexact. Rounding the running sum turns two movements of 0.004 into 0.01, not 0.00.
Summing rounded movements fails on half-cent ties, which round away from zero and so depend on the sign of the
balance: 10.00 - 0.005 is 10.00, while -10.00 - 0.005 is -10.01.

Only those ties need correcting. Each movement is rounded independently, with ties towards negative infinity, and
summed over a window. The few ties are then replayed in order, adding one cent for each whose resulting balance
is non-negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerhouse.functions.money import expand_currency_templates, to_money


def _with_native_and_rouble_columns(rows: DataFrame, *templates: str) -> DataFrame:
    return rows.selectExpr("*", *expand_currency_templates(*templates))


def with_rounded_balances(
    movements: DataFrame, account_keys: Sequence[str]
) -> DataFrame:
    """Add daily `previous` and `closing` balances and their `_rub` variants, with `closing = round(previous + move, 2)`.

    The input must have `on_date`, `move` and `opening`. The opening amount may include fractional cents. It is set
    on the first movement's row and null elsewhere; without it, the balance starts at zero. Each account has
    at most one row per day, which bounds the window size.
    """
    account_window = f"PARTITION BY {', '.join(account_keys)} ORDER BY on_date"
    over_preceding = (
        f"OVER ({account_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    movement = to_money("coalesce(opening[_rub] + move[_rub], move[_rub])")
    rows = _with_native_and_rouble_columns(
        movements, f"{movement} * 200 AS half_cents[_rub]"
    )

    # From here on, amounts are integer cents.
    rows = _with_native_and_rouble_columns(
        rows,
        "shiftright(CAST(ceil(half_cents[_rub]) AS bigint), 1) AS step[_rub]",
        "CAST(ceil(half_cents[_rub]) AS bigint) % 2 != 0 AND ceil(half_cents[_rub]) = half_cents[_rub] AS is_tie[_rub]",
    )
    rows = _with_native_and_rouble_columns(
        rows, f"coalesce(sum(step[_rub]) {over_preceding}, 0) AS summed[_rub]"
    )
    rows = _with_native_and_rouble_columns(
        rows,
        f"collect_list(if(is_tie[_rub], summed[_rub] + step[_rub], NULL)) {over_preceding} AS ties[_rub]",
    )
    tie_correction = "aggregate(ties[_rub], 0L, (back, landed) -> back + if(landed + back >= 0, 1, 0))"
    rows = _with_native_and_rouble_columns(
        rows, f"summed[_rub] + {tie_correction} AS cents[_rub]"
    )

    unadjusted_cents = "cents[_rub] + step[_rub]"
    previous = to_money("cents[_rub] * 0.01")
    closing = to_money(
        f"({unadjusted_cents} + if(is_tie[_rub] AND {unadjusted_cents} >= 0, 1, 0)) * 0.01"
    )
    balance_exprs = expand_currency_templates(
        f"coalesce(opening[_rub], {previous}) AS previous[_rub]",
        f"{closing} AS closing[_rub]",
    )
    return rows.selectExpr(*movements.columns, *balance_exprs)
