SELECT process_name, count(*) AS runs,
       if(count(DISTINCT x) > 1, avg(y) - avg(x) * covar_pop(x, y) / var_pop(x), NULL) AS fixed_seconds,
       if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS seconds_per_row,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, pow(corr(x, y), 2), NULL) AS r_squared
FROM (
    SELECT process_name, rows_processed AS x, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS y
    FROM etl_logs
    WHERE starts_with(process_name, 'LOAD_') AND status IN ('COMPLETED', 'SUCCESS')
)
WHERE x IS NOT NULL AND y >= 0
GROUP BY process_name
