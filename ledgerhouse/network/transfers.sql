SELECT DISTINCT oper_date, credit_amount AS amount, debet_account_rk AS sender, credit_account_rk AS receiver
FROM ft_posting_f
WHERE credit_amount > 0
