-- uses: chart_in_force, currencies_in_force
WITH valid AS (
    SELECT *, DATE '2018-01-31' AS on_date, left(account_number, 5) AS ledger_account
    FROM md_account_d
    WHERE DATE '2018-01-31' BETWEEN data_actual_date AND data_actual_end_date
)
SELECT account_rk, data_actual_date,
       row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1 AS in_force,
       ledger_account, char_type AS characteristic, currency_code IN ('810', '643') AS is_rub, chapter, code_iso_char
FROM valid
LEFT JOIN chart_in_force USING (ledger_account, on_date)
LEFT JOIN currencies_in_force USING (currency_rk, on_date)
