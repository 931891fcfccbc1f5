-- uses: kept_cells
SELECT delivery_id, table_name, column_name, if(value IS NULL, 'not_null', 'max_length') AS rule,
       count(*) AS violations, min(line_no) AS first_line_no
FROM kept_cells
WHERE (required AND value IS NULL) OR length(value) > width
GROUP BY ALL
