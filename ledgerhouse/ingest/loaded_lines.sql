-- The lines that load, each with its values `v` as text in the table's column order.
-- uses: kept_cells, sound_files
SELECT delivery_id, table_name, line_no, list(value ORDER BY column_no) AS v
FROM kept_cells JOIN sound_files USING (delivery_id, table_name)
GROUP BY ALL
