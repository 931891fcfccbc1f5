-- uses: account_balance_corrected
SELECT account_rk, min(on_date) AS start_date, max(on_date) AS end_date, CAST(count(*) AS INTEGER) AS spell_days,
       min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date,
       end_date = DATE '2018-03-31' AS still_open
FROM (
    SELECT *, on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS INTEGER) AS spell
    FROM account_balance_corrected
    WHERE balance_out < 0
)
GROUP BY account_rk, spell
