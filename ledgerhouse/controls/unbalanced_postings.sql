-- uses: postings_in_roubles, accounts_in_force, rates_in_force
WITH accounts AS (
    SELECT account_rk, on_date, is_rub, rate IS NULL AND NOT is_rub AS lacks_rate
    FROM accounts_in_force LEFT JOIN rates_in_force USING (currency_rk, on_date)
)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CAST(debet_amount_rub - credit_amount_rub AS DECIMAL(23, 8)) AS gap_rub,
       CASE WHEN c.account_rk IS NULL OR d.account_rk IS NULL THEN 'account_not_open'
            WHEN credit_amount IS NULL OR debet_amount IS NULL THEN 'missing_amount'
            WHEN credit_currency_rk = debet_currency_rk OR (c.is_rub AND d.is_rub) THEN 'amounts_differ'
            WHEN c.lacks_rate OR d.lacks_rate THEN 'missing_rate'
            ELSE 'off_market_rate' END AS cause
FROM postings_in_roubles
LEFT JOIN accounts c ON c.account_rk = credit_account_rk AND c.on_date = oper_date
LEFT JOIN accounts d ON d.account_rk = debet_account_rk AND d.on_date = oper_date
WHERE gap_rub IS NULL OR abs(gap_rub) > 1
