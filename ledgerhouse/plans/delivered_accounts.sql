-- uses: load_accounts
SELECT * REPLACE ([delivery_id, account_rk] AS account_rk, [delivery_id, currency_rk] AS currency_rk) FROM load_accounts
