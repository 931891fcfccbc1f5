-- uses: calendar_days, account_turnover_mart, account_balance_mart, standard_reports
SELECT 'P_FILL_ACCOUNT_TURNOVER' AS process_name, on_date AS for_date, 'ok' AS status, count(account_rk) AS rows_written
FROM calendar_days LEFT JOIN account_turnover_mart USING (on_date)
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
GROUP BY on_date
UNION ALL
SELECT 'P_FILL_ACCOUNT_BALANCE', on_date, 'ok', count(account_rk)
FROM calendar_days LEFT JOIN account_balance_mart USING (on_date)
WHERE on_date BETWEEN DATE '2017-12-31' AND DATE '2018-03-31'
GROUP BY on_date
UNION ALL
SELECT 'FILL_F101_ROUND_F', on_date + 1, 'ok', count(to_date)
FROM calendar_days LEFT JOIN standard_reports ON to_date = on_date
WHERE on_date IN (DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31')
GROUP BY on_date
