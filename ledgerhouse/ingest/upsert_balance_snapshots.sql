-- uses: load_balances
SELECT on_date, account_rk,
       if(delivery_id IS NULL, s.currency_rk, n.currency_rk) AS currency_rk,
       if(delivery_id IS NULL, s.balance_out, n.balance_out) AS balance_out,
       CASE WHEN delivery_id IS NULL THEN 'kept'
            WHEN s.account_rk IS NULL THEN 'inserted'
            WHEN s.currency_rk IS DISTINCT FROM n.currency_rk THEN 'updated'
            WHEN s.balance_out IS DISTINCT FROM n.balance_out THEN 'updated'
            ELSE 'unchanged' END AS action,
       delivery_id
FROM ft_balance_f s
FULL JOIN (FROM load_balances QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY on_date, account_rk)) n
    USING (on_date, account_rk)
