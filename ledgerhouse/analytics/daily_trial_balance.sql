-- uses: account_balance_corrected, account_turnover_corrected, accounts_in_force
WITH days AS (
    SELECT on_date, ledger_account, char_type AS characteristic, sum(balance_out_rub) AS closing,
           sum(debet_amount_rub) AS debits, sum(credit_amount_rub) AS credits
    FROM account_balance_corrected
    JOIN accounts_in_force USING (account_rk, on_date)
    LEFT JOIN account_turnover_corrected USING (account_rk, on_date)
    GROUP BY ALL
)
SELECT on_date, ledger_account, characteristic,
       CAST(coalesce(opening, 0) AS DECIMAL(23, 8)) AS balance_in,
       CAST(coalesce(debits, 0) AS DECIMAL(23, 8)) AS turn_deb,
       CAST(coalesce(credits, 0) AS DECIMAL(23, 8)) AS turn_cre,
       CAST(coalesce(closing, 0) AS DECIMAL(23, 8)) AS balance_out
FROM days
FULL JOIN (SELECT on_date + 1 AS on_date, ledger_account, characteristic, closing AS opening FROM days)
    USING (on_date, ledger_account, characteristic)
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
