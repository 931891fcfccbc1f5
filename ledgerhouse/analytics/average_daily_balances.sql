-- Averages are rounded in whole numbers, since dividing decimals would give a double.
-- uses: account_balance_corrected
WITH months AS (
    SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS month_start, count(*) AS days,
           CAST(sum(balance_out) * 100000000 AS HUGEINT) AS units,
           CAST(sum(balance_out_rub) * 100000000 AS HUGEINT) AS units_rub,
           min(balance_out_rub) AS min_balance_rub, max(balance_out_rub) AS max_balance_rub
    FROM account_balance_corrected
    WHERE on_date >= DATE '2018-01-01'
    GROUP BY ALL
), rounded AS (
    SELECT *, sign(units) * ((abs(units) + days * 500000) // (days * 1000000)) AS cents,
           sign(units_rub) * ((abs(units_rub) + days * 500000) // (days * 1000000)) AS cents_rub
    FROM months
)
SELECT account_rk, month_start, CAST(days AS INTEGER) AS open_days,
       CAST(CAST(cents AS BIGINT) * 0.01 AS DECIMAL(23, 8)) AS avg_balance,
       CAST(CAST(cents_rub AS BIGINT) * 0.01 AS DECIMAL(23, 8)) AS avg_balance_rub,
       min_balance_rub, max_balance_rub
FROM rounded
