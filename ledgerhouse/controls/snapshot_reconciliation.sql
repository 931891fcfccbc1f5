-- uses: account_balance_corrected
SELECT on_date, account_rk, s.balance_out AS reported, c.balance_out AS computed,
       CAST(reported - computed AS DECIMAL(23, 8)) AS difference,
       CASE WHEN computed IS NULL THEN 'not_computed' WHEN reported IS NULL THEN 'not_reported'
            WHEN abs(difference) < 0.01 THEN 'match' ELSE 'break' END AS status
FROM ft_balance_f s
LEFT JOIN account_balance_corrected c USING (on_date, account_rk)
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
