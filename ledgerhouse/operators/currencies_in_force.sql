-- The version of each currency in force on each day.
-- uses: calendar_days
SELECT on_date, currency_rk, code_iso_char
FROM calendar_days
JOIN md_currency_d ON on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, 'infinity')
QUALIFY row_number() OVER (PARTITION BY currency_rk, on_date ORDER BY data_actual_date DESC) = 1
