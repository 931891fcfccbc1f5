SELECT row_number() OVER (ORDER BY log_id) AS row_no, * FROM etl_logs
