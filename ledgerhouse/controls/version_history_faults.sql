WITH versions (table_name, entity_id, start_date, end_date) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
    UNION ALL SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
    UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date FROM md_exchange_rate_d
    UNION ALL SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s
), reached AS (
    SELECT *, (
        SELECT max(coalesce(e.end_date, DATE '9999-12-31')) FROM versions e
        WHERE e.table_name = v.table_name AND e.entity_id = v.entity_id AND e.start_date < v.start_date
          AND (e.end_date IS NULL OR e.end_date >= e.start_date)
    ) AS reach
    FROM versions v
)
SELECT * EXCLUDE (reach),
       CASE WHEN end_date < start_date THEN 'inverted' WHEN start_date <= reach THEN 'overlap'
            WHEN start_date > reach + 1 THEN 'gap' END AS fault,
       CAST(if(fault = 'gap', start_date - reach - 1, NULL) AS INTEGER) AS gap_days
FROM reached
WHERE fault IS NOT NULL
