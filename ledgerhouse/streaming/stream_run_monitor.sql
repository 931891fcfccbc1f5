SELECT r.process_name, r.start_time, has_start,
       CASE WHEN status IS NULL THEN 'unfinished' WHEN status IN ('COMPLETED', 'SUCCESS', 'ok') THEN 'succeeded'
            WHEN status IN ('FAILED', 'ERROR') THEN 'failed' ELSE 'unknown' END AS outcome,
       end_time, rows_processed
FROM (
    SELECT process_name, start_time, bool_or(status = 'STARTED') AS has_start,
           max(log_id) FILTER (status <> 'STARTED') AS log_id
    FROM etl_logs
    GROUP BY ALL
) r
LEFT JOIN etl_logs USING (log_id)
