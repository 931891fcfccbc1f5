"""Convert postings to directed transfer edges."""

from pyspark.sql import DataFrame


def transfers(postings: DataFrame) -> DataFrame:
    """Return postings with a positive credit `amount` as debit-to-credit account edges, excluding self-transfers."""
    return postings.filter(
        "credit_amount > 0 AND credit_account_rk != debet_account_rk"
    ).selectExpr(
        "oper_date",
        "credit_amount AS amount",
        "debet_account_rk AS sender",
        "credit_account_rk AS receiver",
    )
