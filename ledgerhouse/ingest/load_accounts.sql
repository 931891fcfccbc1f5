-- uses: loaded_lines
SELECT delivery_id, line_no, v[1]::DATE AS data_actual_date, v[2]::DATE AS data_actual_end_date,
       v[3]::BIGINT AS account_rk, v[4] AS account_number, v[5] AS char_type, v[6]::BIGINT AS currency_rk,
       v[7] AS currency_code
FROM loaded_lines WHERE table_name = 'md_account_d'
