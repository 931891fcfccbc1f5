-- uses: postings_in_roubles, accounts_in_force
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start,
       d.ledger_account AS debet_ledger, c.ledger_account AS credit_ledger, count(*) AS postings,
       CAST(sum(debet_amount_rub) AS DECIMAL(23, 8)) AS debet_rub,
       CAST(sum(credit_amount_rub) AS DECIMAL(23, 8)) AS credit_rub
FROM postings_in_roubles
LEFT JOIN accounts_in_force d ON d.account_rk = debet_account_rk AND d.on_date = oper_date
LEFT JOIN accounts_in_force c ON c.account_rk = credit_account_rk AND c.on_date = oper_date
GROUP BY ALL
