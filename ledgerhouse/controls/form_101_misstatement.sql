-- uses: form_101, form_101_corrected
WITH both_reports AS (
    SELECT true AS is_standard, * FROM form_101
    UNION ALL
    SELECT false, * FROM form_101_corrected WHERE from_date = DATE '2018-01-01'
)
SELECT from_date, ledger_account, replace(measure, '_total', '') AS figure,
       CAST(coalesce(sum(amount) FILTER (is_standard), 0) AS DECIMAL(23, 8)) AS standard,
       CAST(coalesce(sum(amount) FILTER (NOT is_standard), 0) AS DECIMAL(23, 8)) AS corrected,
       CAST(standard - corrected AS DECIMAL(23, 8)) AS misstatement
FROM (UNPIVOT both_reports ON COLUMNS('_total$') INTO NAME measure VALUE amount)
GROUP BY from_date, ledger_account, measure
HAVING misstatement <> 0
