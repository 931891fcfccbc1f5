-- uses: account_turnover_corrected
SELECT on_date, account_rk,
       CAST(abs(coalesce(credit_amount_rub, 0)) + abs(coalesce(debet_amount_rub, 0)) AS DECIMAL(23, 8)) AS gross_rub
FROM account_turnover_corrected
