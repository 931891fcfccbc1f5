-- uses: delivered_accounts, load_ledger_accounts
SELECT a.delivery_id AS book, account_rk, left(account_number, 5) AS ledger_account, chapter,
       char_type AS characteristic, currency_code IN ('810', '643') AS is_rub
FROM delivered_accounts a
LEFT JOIN load_ledger_accounts l ON l.delivery_id = a.delivery_id
 AND l.ledger_account = TRY_CAST(regexp_extract(left(account_number, 5), '^\d+$') AS BIGINT)
