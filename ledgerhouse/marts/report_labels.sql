-- Every version of an account with every version of its ledger account. `book` keeps separate ledgers apart.
-- uses: chart_by_prefix
SELECT 0 AS book, account_rk, left(account_number, 5) AS ledger_account, chapter, char_type AS characteristic,
       currency_code IN ('810', '643') AS is_rub
FROM md_account_d
LEFT JOIN chart_by_prefix c ON c.ledger_account = left(account_number, 5)
