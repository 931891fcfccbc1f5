-- The standard Form 101 of the quarter's three months.
-- uses: account_balance_mart, account_turnover_mart, report_labels
WITH amounts AS (
    SELECT 'opening' AS part, on_date + 1 AS from_date, account_rk, balance_out_rub AS x, NULL AS y
    FROM account_balance_mart WHERE on_date = last_day(on_date)
    UNION ALL
    SELECT 'closing', CAST(date_trunc('month', on_date) AS DATE), account_rk, balance_out_rub, NULL
    FROM account_balance_mart WHERE on_date = last_day(on_date)
    UNION ALL
    SELECT 'turnover', CAST(date_trunc('month', on_date) AS DATE), account_rk, debet_amount_rub, credit_amount_rub
    FROM account_turnover_mart
), sums AS (
    SELECT part, book, from_date, ledger_account, chapter, characteristic,
           CAST([sum(if(is_rub, x, 0)), sum(if(is_rub, 0, x)), sum(x)] AS DECIMAL(23, 8)[]) AS x,
           CAST([sum(if(is_rub, y, 0)), sum(if(is_rub, 0, y)), sum(y)] AS DECIMAL(23, 8)[]) AS y
    FROM amounts JOIN report_labels USING (account_rk)
    GROUP BY ALL
)
SELECT book, from_date, last_day(from_date) AS to_date, o.chapter, ledger_account, o.characteristic,
       o.x[1] AS balance_in_rub, o.x[2] AS balance_in_val, o.x[3] AS balance_in_total,
       t.x[1] AS turn_deb_rub, t.x[2] AS turn_deb_val, t.x[3] AS turn_deb_total,
       t.y[1] AS turn_cre_rub, t.y[2] AS turn_cre_val, t.y[3] AS turn_cre_total,
       c.x[1] AS balance_out_rub, c.x[2] AS balance_out_val, c.x[3] AS balance_out_total
FROM (FROM sums WHERE part = 'opening') o
JOIN (FROM sums WHERE part = 'closing') c USING (book, from_date, ledger_account)
LEFT JOIN (FROM sums WHERE part = 'turnover') t USING (book, from_date, ledger_account)
