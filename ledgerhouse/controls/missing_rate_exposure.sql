-- uses: posting_legs, accounts_in_force, rates_in_force
SELECT currency_rk, on_date AS oper_date, count(*) AS legs, count(DISTINCT account_rk) AS accounts,
       CAST(sum(abs(amount)) AS DECIMAL(23, 8)) AS gross_amount
FROM posting_legs
JOIN accounts_in_force USING (account_rk, on_date)
LEFT JOIN rates_in_force USING (currency_rk, on_date)
WHERE amount IS NOT NULL AND NOT is_rub AND rate IS NULL
GROUP BY ALL
