-- uses: account_balance_corrected, account_turnover_corrected, accounts_in_force, chart_in_force
WITH amounts AS (
    SELECT 'in' AS figure, on_date + 1 AS day_in_month, on_date, account_rk, balance_out_rub AS amount
    FROM account_balance_corrected WHERE on_date = last_day(on_date)
    UNION ALL
    SELECT 'out', on_date, on_date, account_rk, balance_out_rub
    FROM account_balance_corrected WHERE on_date = last_day(on_date)
    UNION ALL
    SELECT 'deb', on_date, on_date, account_rk, debet_amount_rub FROM account_turnover_corrected
    UNION ALL
    SELECT 'cre', on_date, on_date, account_rk, credit_amount_rub FROM account_turnover_corrected
), sums AS (
    SELECT CAST(date_trunc('month', day_in_month) AS DATE) AS from_date, chapter, ledger_account, char_type, figure,
           CAST([sum(if(is_rub, amount, 0)), sum(if(is_rub, 0, amount)), sum(amount)] AS DECIMAL(23, 8)[]) AS parts
    FROM amounts
    JOIN accounts_in_force USING (account_rk, on_date)
    LEFT JOIN chart_in_force USING (ledger_account, on_date)
    WHERE day_in_month BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
    GROUP BY ALL
)
SELECT from_date, last_day(from_date) AS to_date, chapter, ledger_account, char_type AS characteristic,
       f['in'][1] AS balance_in_rub, f['in'][2] AS balance_in_val, f['in'][3] AS balance_in_total,
       f['deb'][1] AS turn_deb_rub, f['deb'][2] AS turn_deb_val, f['deb'][3] AS turn_deb_total,
       f['cre'][1] AS turn_cre_rub, f['cre'][2] AS turn_cre_val, f['cre'][3] AS turn_cre_total,
       f['out'][1] AS balance_out_rub, f['out'][2] AS balance_out_val, f['out'][3] AS balance_out_total
FROM (SELECT * EXCLUDE (figure, parts), map_from_entries(list((figure, parts))) AS f FROM sums GROUP BY ALL)
