-- uses: gross_turnover, accounts_in_force
SELECT month_start, ledger_account,
       CAST(row_number() OVER (w ORDER BY gross_rub DESC, account_rk) AS INTEGER) AS place, account_rk, gross_rub,
       gross_rub / nullif(sum(gross_rub) OVER w, 0) AS share
FROM (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, ledger_account, account_rk,
           CAST(sum(gross_rub) AS DECIMAL(23, 8)) AS gross_rub
    FROM gross_turnover JOIN accounts_in_force USING (account_rk, on_date)
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY month_start, ledger_account)
QUALIFY place <= 10
