WITH loads AS (
    SELECT min(log_id) AS log_id, process_name, start_time, end_time
    FROM etl_logs
    WHERE starts_with(process_name, 'LOAD_') AND status <> 'STARTED' AND end_time > start_time
    GROUP BY ALL
)
SELECT a.*, count(*) AS other_loads
FROM loads a
JOIN loads b ON a.process_name = b.process_name AND a.log_id <> b.log_id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
