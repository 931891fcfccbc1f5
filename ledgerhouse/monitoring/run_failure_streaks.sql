WITH runs AS (
    SELECT *, status IN ('FAILED', 'ERROR') AS failed
    FROM etl_logs
    WHERE status IN ('FAILED', 'ERROR', 'COMPLETED', 'SUCCESS', 'ok')
    QUALIFY log_id = max(log_id) OVER (PARTITION BY process_name, start_time)
), recoveries AS (
    SELECT *,
           min(if(failed, NULL, start_time)) OVER (PARTITION BY process_name ORDER BY start_time DESC) AS recovered_at
    FROM runs
)
SELECT process_name, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS failures,
       last(error_message ORDER BY start_time) AS last_error, recovered_at
FROM recoveries
WHERE failed
GROUP BY process_name, recovered_at
