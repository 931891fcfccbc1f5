-- uses: rates_in_force
WITH days AS (
    SELECT currency_rk, DATE '2017-12-31' + CAST(unnest(range(91)) AS INTEGER) AS on_date
    FROM (SELECT currency_rk FROM md_currency_d UNION SELECT currency_rk FROM md_exchange_rate_d)
)
SELECT currency_rk, on_date, coalesce(r.rate, 1.0) AS rate, r.rate IS NULL AS rate_missing
FROM days LEFT JOIN rates_in_force r USING (currency_rk, on_date)
