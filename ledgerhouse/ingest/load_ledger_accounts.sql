-- uses: loaded_lines
SELECT delivery_id, line_no, v[1] AS chapter, v[2] AS chapter_name, v[3]::INTEGER AS section_number,
       v[4] AS section_name, v[5] AS subsection_name, v[6]::INTEGER AS ledger1_account, v[7] AS ledger1_account_name,
       v[8]::BIGINT AS ledger_account, v[9] AS ledger_account_name, v[10] AS characteristic,
       v[11]::DATE AS start_date, v[12]::DATE AS end_date
FROM loaded_lines WHERE table_name = 'md_ledger_account_s'
