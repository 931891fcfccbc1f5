-- uses: extract_columns, extract_records
WITH expected AS (
    SELECT delivery_id, unnest((SELECT list(c) FROM extract_columns c), recursive := true)
    FROM (SELECT DISTINCT delivery_id FROM extract_lines)
), found AS (
    SELECT delivery_id, table_name, count(present) > 0 AS present, count(cells) > 0 AS has_header,
           string_agg(column_name, ',' ORDER BY column_no)
               FILTER (NOT list_contains(cells, column_name)) AS missing_columns
    FROM expected
    LEFT JOIN (SELECT DISTINCT delivery_id, file_name, true AS present FROM extract_lines)
        USING (delivery_id, file_name)
    LEFT JOIN (FROM extract_records WHERE line_no = 1) USING (delivery_id, file_name)
    GROUP BY ALL
)
SELECT delivery_id, table_name,
       CASE WHEN NOT present THEN 'missing_file' WHEN NOT has_header THEN 'no_header'
            WHEN missing_columns IS NOT NULL THEN 'missing_columns' ELSE 'ok' END AS status,
       missing_columns
FROM found
