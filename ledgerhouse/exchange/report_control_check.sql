-- uses: import_report_files
WITH figures AS (
    SELECT report_id, revision, line_no, characteristic, coalesce(COLUMNS('_(rub|val|total)$'), 0)
    FROM import_report_files
), gaps AS (
    SELECT report_id, revision, line_no,
           unnest(['balance_in', 'turn_deb', 'turn_cre', 'balance_out', 'movement']) AS rule,
           unnest(CAST([
               balance_in_total - balance_in_rub - balance_in_val,
               turn_deb_total - turn_deb_rub - turn_deb_val,
               turn_cre_total - turn_cre_rub - turn_cre_val,
               balance_out_total - balance_out_rub - balance_out_val,
               balance_out_total - balance_in_total
                   - (turn_deb_total - turn_cre_total) * CASE characteristic WHEN 'А' THEN 1 WHEN 'П' THEN -1 END
           ] AS DECIMAL(23, 8)[])) AS gap
    FROM figures
)
SELECT * FROM gaps WHERE if(rule = 'movement', abs(gap) > 0.05, gap <> 0)
