-- The versions of the chart of accounts under each account number prefix that matches them numerically.
SELECT prefix AS ledger_account, l.* EXCLUDE (ledger_account)
FROM (SELECT DISTINCT left(account_number, 5) AS prefix FROM md_account_d)
JOIN md_ledger_account_s l ON regexp_full_match(prefix, '[0-9]+') AND TRY_CAST(prefix AS BIGINT) = l.ledger_account
