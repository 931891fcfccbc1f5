-- The cells of the lines that are not skipped.
-- uses: extract_cells, rejected_extract_rows
SELECT * FROM extract_cells ANTI JOIN rejected_extract_rows USING (delivery_id, table_name, line_no)
