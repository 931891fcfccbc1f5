-- uses: daily_sums, accounts_in_force, rates_in_force
SELECT on_date, account_rk,
       credit_amount, CAST(round(credit_amount * coalesce(rate, 1.0), 8) AS DECIMAL(23, 8)) AS credit_amount_rub,
       debet_amount, CAST(round(debet_amount * coalesce(rate, 1.0), 8) AS DECIMAL(23, 8)) AS debet_amount_rub
FROM daily_sums
JOIN accounts_in_force USING (account_rk, on_date)
LEFT JOIN rates_in_force USING (currency_rk, on_date)
