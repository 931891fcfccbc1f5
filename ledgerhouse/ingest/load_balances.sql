-- uses: loaded_lines
SELECT delivery_id, line_no, v[1]::DATE AS on_date, v[2]::BIGINT AS account_rk, v[3]::BIGINT AS currency_rk,
       v[4]::DECIMAL(23, 8) AS balance_out
FROM loaded_lines WHERE table_name = 'ft_balance_f'
