SELECT * REPLACE (
    nullif(process_name, '') AS process_name, nullif(status, '') AS status, nullif(error_message, '') AS error_message
)
FROM etl_logs
