-- uses: account_balance_corrected, accounts_in_force
WITH days AS (
    SELECT account_rk, on_date, ledger_account, char_type, balance_out_rub,
           lag(balance_out_rub) OVER (PARTITION BY account_rk ORDER BY on_date) AS brought_forward
    FROM account_balance_corrected JOIN accounts_in_force USING (account_rk, on_date)
)
SELECT on_date, account_rk,
       CASE WHEN today.char_type IS NULL THEN 'closed' WHEN eve.char_type IS NULL THEN 'reopened'
            ELSE 'reclassified' END AS event,
       eve.ledger_account AS from_ledger, eve.char_type AS from_type,
       today.ledger_account AS to_ledger, today.char_type AS to_type,
       coalesce(eve.balance_out_rub, today.brought_forward) AS amount_rub
FROM (SELECT * REPLACE (on_date + 1 AS on_date) FROM days) eve
FULL JOIN days today USING (account_rk, on_date)
WHERE on_date <= DATE '2018-03-31' AND amount_rub <> 0
  AND (from_ledger IS DISTINCT FROM to_ledger OR from_type IS DISTINCT FROM to_type)
