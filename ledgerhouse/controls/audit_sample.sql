-- uses: postings_in_roubles
WITH items AS (
    SELECT row_number() OVER w AS item_no, oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
           credit_amount_rub, CAST(sum(credit_amount_rub) OVER w AS DECIMAL(38, 8)) AS cumulative_rub
    FROM postings_in_roubles
    WHERE credit_amount_rub > 0
    WINDOW w AS (
        ORDER BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount ROWS UNBOUNDED PRECEDING
    )
), points AS (
    SELECT *, CAST(floor(cumulative_rub) AS BIGINT) // 1000000 AS passed FROM items
)
SELECT * EXCLUDE (passed), passed - lag(passed, 1, 0) OVER (ORDER BY item_no) AS hits FROM points QUALIFY hits > 0
