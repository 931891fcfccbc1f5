-- uses: gross_turnover
SELECT d.on_date, d.account_rk, d.gross_rub, CAST(count(*) AS INTEGER) AS history_days,
       list_sort(list(h.gross_rub))[(count(*) + 1) // 2] AS median_rub
FROM gross_turnover d
JOIN gross_turnover h ON h.account_rk = d.account_rk AND h.on_date BETWEEN d.on_date - 28 AND d.on_date - 1
GROUP BY d.on_date, d.account_rk, d.gross_rub
HAVING history_days >= 8 AND median_rub > 0 AND d.gross_rub > 20 * median_rub
