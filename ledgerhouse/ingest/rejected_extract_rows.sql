-- uses: extract_cells
SELECT delivery_id, table_name, line_no, column_name, cell AS bad_value, line_text
FROM extract_cells
WHERE kind = 'date' AND value IS NULL AND lower(cell) <> 'null'
QUALIFY column_no = min(column_no) OVER (PARTITION BY delivery_id, table_name, line_no)
