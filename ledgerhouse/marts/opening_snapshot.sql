-- The snapshot of the opening date, converted at the rate of its own currency.
-- uses: rates_in_force
SELECT on_date, account_rk, balance_out,
       CAST(round(balance_out * coalesce(rate, 1.0), 2) AS DECIMAL(23, 8)) AS balance_out_rub
FROM ft_balance_f
LEFT JOIN rates_in_force USING (currency_rk, on_date)
WHERE on_date = DATE '2017-12-31'
