-- uses: balances_with_feed, account_balance_corrected
SELECT on_date, account_rk, o.balance_out AS old_balance, n.balance_out AS new_balance,
       o.balance_out_rub AS old_balance_rub, n.balance_out_rub AS new_balance_rub
FROM account_balance_corrected o
JOIN balances_with_feed n USING (on_date, account_rk)
WHERE o.balance_out <> n.balance_out OR o.balance_out_rub <> n.balance_out_rub
