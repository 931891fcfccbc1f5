-- uses: account_balance_corrected, account_turnover_corrected, accounts_in_force
WITH debits AS (
    SELECT account_rk,
           sum(debet_amount) FILTER (DATE '2018-03-31' - on_date BETWEEN 0 AND 7) AS young,
           sum(debet_amount) FILTER (DATE '2018-03-31' - on_date BETWEEN 8 AND 30) AS middle,
           sum(debet_amount) FILTER (DATE '2018-03-31' - on_date BETWEEN 31 AND 60) AS older
    FROM account_turnover_corrected
    WHERE debet_amount > 0
    GROUP BY account_rk
)
SELECT account_rk, balance_out,
       CAST(least(balance_out, coalesce(young, 0)) AS DECIMAL(23, 8)) AS age_0_7,
       CAST(least(balance_out - age_0_7, coalesce(middle, 0)) AS DECIMAL(23, 8)) AS age_8_30,
       CAST(least(balance_out - age_0_7 - age_8_30, coalesce(older, 0)) AS DECIMAL(23, 8)) AS age_31_60,
       CAST(balance_out - age_0_7 - age_8_30 - age_31_60 AS DECIMAL(23, 8)) AS age_over_60
FROM account_balance_corrected
JOIN accounts_in_force USING (account_rk, on_date)
LEFT JOIN debits USING (account_rk)
WHERE on_date = DATE '2018-03-31' AND char_type = 'А' AND balance_out > 0
