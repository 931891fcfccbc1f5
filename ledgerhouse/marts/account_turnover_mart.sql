-- uses: daily_sums, rates_in_force
SELECT on_date, account_rk,
       credit_amount, CAST(round(credit_amount * coalesce(rate, 1.0), 8) AS DECIMAL(23, 8)) AS credit_amount_rub,
       debet_amount, CAST(round(debet_amount * coalesce(rate, 1.0), 8) AS DECIMAL(23, 8)) AS debet_amount_rub
FROM daily_sums
JOIN md_account_d USING (account_rk)
LEFT JOIN rates_in_force USING (currency_rk, on_date)
WHERE credit_amount > 0 OR (credit_amount IS NULL AND debet_amount > 0)
