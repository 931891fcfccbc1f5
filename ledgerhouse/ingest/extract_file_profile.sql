-- uses: extract_records
SELECT delivery_id, file_name, mark AS "delimiter", CAST(len(cells) AS INTEGER) AS column_count,
       array_to_string(cells, ',') AS column_names, data_lines
FROM (
    SELECT delivery_id, file_name, count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
    FROM extract_lines GROUP BY ALL
)
LEFT JOIN (FROM extract_records WHERE line_no = 1) USING (delivery_id, file_name)
