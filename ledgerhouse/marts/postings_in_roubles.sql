-- uses: accounts_in_force, rates_in_force
WITH account_rates AS (
    SELECT account_rk, on_date, currency_rk, coalesce(rate, 1.0) AS rate
    FROM accounts_in_force LEFT JOIN rates_in_force USING (currency_rk, on_date)
)
SELECT p.*, c.currency_rk AS credit_currency_rk, d.currency_rk AS debet_currency_rk,
       CAST(round(credit_amount * c.rate, 8) AS DECIMAL(23, 8)) AS credit_amount_rub,
       CAST(round(debet_amount * d.rate, 8) AS DECIMAL(23, 8)) AS debet_amount_rub
FROM ft_posting_f p
LEFT JOIN account_rates c ON c.account_rk = credit_account_rk AND c.on_date = oper_date
LEFT JOIN account_rates d ON d.account_rk = debet_account_rk AND d.on_date = oper_date
