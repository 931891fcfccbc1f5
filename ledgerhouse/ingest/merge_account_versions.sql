-- uses: load_accounts
WITH merged AS (
    SELECT * EXCLUDE (line_no)
    FROM (FROM md_account_d UNION ALL BY NAME FROM load_accounts)
    QUALIFY row_number() OVER (PARTITION BY account_rk, data_actual_date ORDER BY delivery_id DESC NULLS LAST) = 1
), cuts AS (
    SELECT *,
           if(count(delivery_id) OVER w > 0, lead(data_actual_date) OVER (w ORDER BY data_actual_date) - 1, NULL) AS cut
    FROM merged
    WINDOW w AS (PARTITION BY account_rk)
)
SELECT * EXCLUDE (cut) REPLACE (least(data_actual_end_date, cut) AS data_actual_end_date),
       coalesce(cut < data_actual_end_date, false) AS shortened
FROM cuts
