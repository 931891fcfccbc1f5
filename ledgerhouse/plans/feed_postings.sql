-- The feed's messages that have a date and both accounts, each once.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
FROM (SELECT DISTINCT * FROM posting_feed)
WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
