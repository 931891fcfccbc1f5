-- uses: loaded_lines
SELECT delivery_id, line_no, v[1]::BIGINT AS currency_rk, v[2]::DATE AS data_actual_date,
       v[3]::DATE AS data_actual_end_date, v[4] AS currency_code, v[5] AS code_iso_char
FROM loaded_lines WHERE table_name = 'md_currency_d'
