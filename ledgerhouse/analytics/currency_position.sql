-- uses: account_balance_corrected, accounts_in_force, rates_in_force, currencies_in_force
WITH totals AS (
    SELECT on_date, currency_rk,
           CAST(sum(if(char_type = 'А', balance_out, 0)) AS DECIMAL(23, 8)) AS assets,
           CAST(sum(if(char_type = 'П', balance_out, 0)) AS DECIMAL(23, 8)) AS liabilities
    FROM account_balance_corrected JOIN accounts_in_force USING (account_rk, on_date)
    GROUP BY ALL
)
SELECT on_date, currency_rk, code_iso_char, assets, liabilities,
       CAST(assets - liabilities AS DECIMAL(23, 8)) AS net_position,
       CAST(round(net_position * coalesce(rate, 1.0), 2) AS DECIMAL(23, 8)) AS net_position_rub
FROM totals
LEFT JOIN currencies_in_force USING (currency_rk, on_date)
LEFT JOIN rates_in_force USING (currency_rk, on_date)
