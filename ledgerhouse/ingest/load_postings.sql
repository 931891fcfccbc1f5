-- uses: loaded_lines
SELECT delivery_id, line_no, v[1]::DATE AS oper_date, v[2]::BIGINT AS credit_account_rk,
       v[3]::BIGINT AS debet_account_rk, v[4]::DECIMAL(23, 8) AS credit_amount, v[5]::DECIMAL(23, 8) AS debet_amount
FROM loaded_lines WHERE table_name = 'ft_posting_f'
