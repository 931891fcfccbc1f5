-- uses: kept_cells
SELECT delivery_id, table_name, key_date, key_id, count(*) AS copies,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM (
    SELECT delivery_id, table_name, line_no, CAST(max(value) FILTER (kind = 'date') AS DATE) AS key_date,
           CAST(max(value) FILTER (kind = 'bigint') AS BIGINT) AS key_id
    FROM kept_cells WHERE in_key GROUP BY ALL HAVING count(value) = 2
)
GROUP BY ALL
HAVING copies > 1
