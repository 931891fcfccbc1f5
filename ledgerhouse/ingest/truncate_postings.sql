SELECT 'TRUNCATE FT_POSTING_F' AS process_name, 'COMPLETED' AS status, CAST(NULL AS BIGINT) AS rows_processed,
       count(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after
FROM ft_posting_f
