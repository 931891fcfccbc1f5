-- uses: load_balances, load_accounts
SELECT table_name, key_date, account_rk, count(*) AS deliveries, count(DISTINCT content) AS variants,
       max(delivery_id) AS winning_delivery_id
FROM (
    SELECT 'ft_balance_f' AS table_name, on_date AS key_date, account_rk, delivery_id,
           CAST((currency_rk, balance_out) AS VARCHAR) AS content
    FROM load_balances
    UNION ALL
    SELECT 'md_account_d', data_actual_date, account_rk, delivery_id,
           CAST((data_actual_end_date, account_number, char_type, currency_rk, currency_code) AS VARCHAR)
    FROM load_accounts
)
GROUP BY ALL
HAVING variants > 1
