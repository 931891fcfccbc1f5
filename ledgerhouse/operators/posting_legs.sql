-- The credit and the debit leg of every posting.
SELECT oper_date AS on_date, credit_account_rk AS account_rk, debet_account_rk AS counterparty_rk,
       'credit' AS side, credit_amount AS amount
FROM ft_posting_f
UNION ALL
SELECT oper_date, debet_account_rk, credit_account_rk, 'debet', debet_amount
FROM ft_posting_f
