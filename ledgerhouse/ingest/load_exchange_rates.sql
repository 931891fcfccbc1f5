-- uses: loaded_lines
SELECT delivery_id, line_no, v[1]::DATE AS data_actual_date, v[2]::DATE AS data_actual_end_date,
       v[3]::BIGINT AS currency_rk, v[4]::DECIMAL(14, 8) AS reduced_cource, v[5] AS code_iso_num
FROM loaded_lines WHERE table_name = 'md_exchange_rate_d'
