-- uses: account_balance_corrected, posting_legs
SELECT account_rk, last_posting_date, CAST(on_date - last_posting_date AS INTEGER) AS idle_days,
       balance_out, balance_out_rub
FROM account_balance_corrected
LEFT JOIN (
    SELECT account_rk, max(on_date) AS last_posting_date FROM posting_legs
    WHERE on_date < DATE '2018-02-15' GROUP BY ALL
) USING (account_rk)
WHERE on_date = DATE '2018-03-31' AND account_rk NOT IN (
    SELECT account_rk FROM posting_legs WHERE on_date BETWEEN DATE '2018-02-15' AND DATE '2018-03-31'
)
