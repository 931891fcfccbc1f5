-- uses: feed_legs, account_balance_corrected, accounts_in_force
SELECT account_rk, balance_out AS closed_balance, count(amount) AS legs,
       CAST(balance_out + coalesce(sum(if((char_type = 'А') = (side = 'debet'), amount, -amount)), 0)
            AS DECIMAL(23, 8)) AS live_balance
FROM account_balance_corrected
JOIN accounts_in_force USING (account_rk, on_date)
LEFT JOIN feed_legs USING (account_rk)
WHERE on_date = DATE '2018-03-31'
GROUP BY account_rk, balance_out
