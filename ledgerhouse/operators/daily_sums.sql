-- Native credit and debit per account and day, where there is any amount.
-- uses: posting_legs
SELECT on_date, account_rk,
       CAST(sum(amount) FILTER (side = 'credit') AS DECIMAL(23, 8)) AS credit_amount,
       CAST(sum(amount) FILTER (side = 'debet') AS DECIMAL(23, 8)) AS debet_amount
FROM posting_legs
WHERE amount IS NOT NULL
GROUP BY ALL
