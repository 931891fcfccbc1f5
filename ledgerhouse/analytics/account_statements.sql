-- uses: posting_legs, opening_snapshot
SELECT account_rk, row_number() OVER w AS entry_no, l.on_date AS oper_date, side, counterparty_rk, amount,
       CAST(coalesce(balance_out, 0) + sum(if((char_type = 'А') = (side = 'debet'), amount, -amount)) OVER w
            AS DECIMAL(23, 8)) AS balance
FROM posting_legs l
JOIN (SELECT account_rk, arg_max(char_type, data_actual_date) AS char_type FROM md_account_d GROUP BY ALL)
    USING (account_rk)
LEFT JOIN opening_snapshot USING (account_rk)
WHERE char_type IN ('А', 'П') AND amount IS NOT NULL AND l.on_date > DATE '2017-12-31'
WINDOW w AS (PARTITION BY account_rk ORDER BY l.on_date, side, counterparty_rk, amount ROWS UNBOUNDED PRECEDING)
