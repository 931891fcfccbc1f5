-- uses: calendar_days, account_balance_mart
SELECT account_rk, min(on_date) AS first_date,
       if(arg_min(has_previous, on_date), 'bad_char_type', 'no_previous_balance') AS reason,
       CAST(count(DISTINCT on_date) AS INTEGER) AS blocked_days
FROM (
    SELECT a.account_rk, d.on_date, char_type,
           EXISTS (
               SELECT 1 FROM account_balance_mart b
               WHERE b.account_rk = a.account_rk AND b.on_date = d.on_date - 1 AND balance_out IS NOT NULL
           ) AS has_previous
    FROM calendar_days d
    JOIN md_account_d a ON d.on_date BETWEEN data_actual_date AND data_actual_end_date
    WHERE d.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
)
WHERE NOT has_previous OR char_type NOT IN ('А', 'П')
GROUP BY account_rk
