-- uses: kept_cells
SELECT delivery_id, table_name, line_no, column_name, cell AS lost_value
FROM kept_cells
WHERE kind NOT IN ('text', 'date') AND cell IS NOT NULL AND value IS NULL
