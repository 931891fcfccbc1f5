-- The rate version of each currency in force on each day. Its rate may be null.
-- uses: calendar_days
SELECT on_date, currency_rk, reduced_cource AS rate
FROM calendar_days
JOIN md_exchange_rate_d ON on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, 'infinity')
QUALIFY row_number() OVER (PARTITION BY currency_rk, on_date ORDER BY data_actual_date DESC) = 1
