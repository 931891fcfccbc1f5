-- uses: extract_cells
SELECT delivery_id, line_no, c[1] AS oper_date, c[2] AS credit_account_rk, c[3] AS debet_account_rk,
       c[4] AS credit_amount, c[5] AS debet_amount
FROM (
    SELECT delivery_id, line_no, list(raw_cell ORDER BY column_no) AS c
    FROM extract_cells WHERE table_name = 'ft_posting_f' GROUP BY ALL
)
