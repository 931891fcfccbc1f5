-- One step of the recursion closes each account's next open day.
-- uses: accounts_in_force, account_turnover_corrected, opening_snapshot
WITH RECURSIVE open_days AS MATERIALIZED (
    SELECT account_rk, on_date, row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS day_no,
           if(char_type = 'А', 1, -1) * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0)) AS move,
           if(char_type = 'А', 1, -1) * (coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0)) AS move_rub,
           if(on_date = DATE '2017-12-31', coalesce(balance_out, 0), NULL) AS opening,
           if(on_date = DATE '2017-12-31', coalesce(balance_out_rub, 0), NULL) AS opening_rub
    FROM accounts_in_force
    LEFT JOIN account_turnover_corrected USING (account_rk, on_date)
    LEFT JOIN opening_snapshot USING (account_rk, on_date)
    WHERE on_date BETWEEN DATE '2017-12-31' AND DATE '2018-03-31' AND char_type IN ('А', 'П')
), mart AS (
    SELECT DISTINCT CAST(0 AS BIGINT) AS day_no, CAST(NULL AS DATE) AS on_date, account_rk,
           CAST(0 AS DECIMAL(23, 8)) AS balance_out, CAST(0 AS DECIMAL(23, 8)) AS balance_out_rub
    FROM open_days
    UNION ALL
    SELECT d.day_no, d.on_date, d.account_rk,
           coalesce(opening, CAST(round(balance_out + move, 2) AS DECIMAL(23, 8))),
           coalesce(opening_rub, CAST(round(balance_out_rub + move_rub, 2) AS DECIMAL(23, 8)))
    FROM mart p
    JOIN open_days d ON d.account_rk = p.account_rk AND d.day_no = p.day_no + 1
)
SELECT * EXCLUDE (day_no) FROM mart WHERE day_no > 0
