-- uses: posting_legs, accounts_in_force
SELECT account_rk, if(account_rk IN (SELECT account_rk FROM md_account_d), 'not_valid', 'unknown_account') AS reason,
       count(*) AS legs,
       CAST(sum(amount) FILTER (side = 'credit') AS DECIMAL(23, 8)) AS credit_amount,
       CAST(sum(amount) FILTER (side = 'debet') AS DECIMAL(23, 8)) AS debet_amount,
       min(on_date) AS first_date, max(on_date) AS last_date
FROM posting_legs ANTI JOIN accounts_in_force USING (account_rk, on_date)
GROUP BY account_rk
