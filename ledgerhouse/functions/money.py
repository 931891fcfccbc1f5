"""Exact money arithmetic. Amounts are SQL expressions; rounding is half away from zero.

Spark widens a sum to decimal(33,8) and silently reduces the scale when such a value is multiplied. Each
multiplication here first casts its operand back to the money type to preserve all decimal places.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerhouse.schemas import MONEY

MONEY_PLACES = 8


def to_money(amount: str) -> str:
    """Cast the amount to the money type, which has eight decimal places."""
    return f"CAST({amount} AS {MONEY})"


def round_to_cents(amount: str) -> str:
    """Round the amount to two decimal places."""
    return to_money(f"round({amount}, 2)")


def convert_currency(
    amount: str, rate: str = "rate", places: int = MONEY_PLACES
) -> str:
    """Multiply the amount by an exchange rate, rounding only once."""
    product = f"{to_money(amount)} * {rate}"
    return to_money(
        product if places == MONEY_PLACES else f"round({product}, {places})"
    )


def multiply_money(amount: str, multiplier: str) -> str:
    """Multiply the amount by an integer."""
    return to_money(f"{to_money(amount)} * CAST({multiplier} AS decimal(14,0))")


def sum_money(amount: str, name: str | None = None) -> Column:
    """Sum the amounts as the money type, aliased to `name` or the input column name. Null if all amounts are null."""
    return expr(f"{to_money(f'sum({amount})')} AS {name or amount}")


def expand_currency_templates(*templates: str) -> list[str]:
    """Expand each SQL template twice: `[_rub]` is removed for native amounts and replaced with `_rub` for roubles."""
    return [
        template.replace("[_rub]", suffix)
        for template in templates
        for suffix in ("", "_rub")
    ]
