SELECT row_number() OVER (ORDER BY start_time DESC, log_id DESC) AS row_no, process_name, start_time, end_time, status,
       rows_processed, epoch_us(end_time) - epoch_us(start_time) AS duration_us, error_message
FROM etl_logs
