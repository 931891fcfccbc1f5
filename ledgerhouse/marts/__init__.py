"""The three marts: daily turnover, daily balances and the monthly trial balance (Form 101)."""
