-- uses: account_balance_corrected, accounts_in_force, rates_in_force
SELECT on_date, account_rk, currency_rk, balance_out, rate, balance_out_rub AS booked_rub,
       CAST(round(balance_out * rate, 2) AS DECIMAL(23, 8)) AS revalued_rub,
       CAST(revalued_rub - booked_rub AS DECIMAL(23, 8)) AS adjustment
FROM account_balance_corrected
JOIN accounts_in_force USING (account_rk, on_date)
LEFT JOIN rates_in_force USING (currency_rk, on_date)
WHERE on_date IN (DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31') AND NOT is_rub
