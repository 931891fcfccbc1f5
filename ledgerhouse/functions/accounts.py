"""SQL expressions that derive attributes of an account version from the columns of `md_account_d`."""

# Account types. Both are Cyrillic letters; the Latin A that looks the same is not a valid type.
ASSET = "\N{CYRILLIC CAPITAL LETTER A}"
LIABILITY = "\N{CYRILLIC CAPITAL LETTER PE}"
# Numeric currency codes of the rouble before and after its redenomination.
ROUBLE_CODES = ("810", "643")

IS_ASSET = f"char_type = '{ASSET}'"
IS_LIABILITY = f"char_type = '{LIABILITY}'"
HAS_VALID_TYPE = f"char_type IN ('{ASSET}', '{LIABILITY}')"
LEDGER_ACCOUNT = "substring(account_number, 1, 5)"


def chart_number(ledger_account: str) -> str:
    """Cast a ledger account to its number in the chart of accounts, or null if it isn't all digits."""
    return rf"if({ledger_account} RLIKE r'^[0-9]+\z', try_cast({ledger_account} AS bigint), NULL)"


def balance_change(net_debit: str, is_asset: str = IS_ASSET) -> str:
    """Return the signed balance change: debits increase an asset account and decrease a liability account."""
    return f"if({is_asset}, {net_debit}, 0 - ({net_debit}))"
