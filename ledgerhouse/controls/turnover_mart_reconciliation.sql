-- uses: daily_sums, account_turnover_mart
SELECT s.*, coalesce(stored, 0) AS mart_rows,
       CASE WHEN account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown_account'
            WHEN stored IS NULL THEN 'filtered' ELSE 'repeated' END AS reason
FROM daily_sums s
LEFT JOIN (SELECT on_date, account_rk, count(*) AS stored FROM account_turnover_mart GROUP BY ALL)
    USING (on_date, account_rk)
WHERE stored IS DISTINCT FROM 1
