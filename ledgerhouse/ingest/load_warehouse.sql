-- uses: extract_columns, source_contract_check, sound_files, loaded_lines, rejected_extract_rows
WITH files AS (
    SELECT delivery_id, table_name, load_order, status = 'missing_file' AS absent, s.delivery_id IS NULL AS fails
    FROM source_contract_check
    JOIN (SELECT DISTINCT table_name, load_order FROM extract_columns) USING (table_name)
    LEFT JOIN sound_files s USING (delivery_id, table_name)
), judged AS (
    SELECT delivery_id, table_name, load_order, CASE
        WHEN absent THEN 'MISSING'
        WHEN EXISTS (
            SELECT 1 FROM files o
            WHERE o.delivery_id = f.delivery_id AND (o.absent OR (o.fails AND o.load_order < f.load_order))
        ) THEN 'SKIPPED'
        WHEN fails THEN 'FAILED'
        ELSE 'COMPLETED'
    END AS status
    FROM files f
)
SELECT j.*, if(status = 'COMPLETED', coalesce(l.n, 0), NULL) AS rows_loaded,
       if(status = 'COMPLETED', coalesce(r.n, 0), NULL) AS rows_rejected
FROM judged j
LEFT JOIN (SELECT delivery_id, table_name, count(*) AS n FROM loaded_lines GROUP BY ALL) l
    USING (delivery_id, table_name)
LEFT JOIN (SELECT delivery_id, table_name, count(*) AS n FROM rejected_extract_rows GROUP BY ALL) r
    USING (delivery_id, table_name)
