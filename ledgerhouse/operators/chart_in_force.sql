-- The version of each ledger account in force on each day.
-- uses: calendar_days, chart_by_prefix
SELECT on_date, ledger_account, chapter, section_number, ledger1_account
FROM calendar_days
JOIN chart_by_prefix ON on_date BETWEEN start_date AND coalesce(end_date, 'infinity')
QUALIFY row_number() OVER (PARTITION BY ledger_account, on_date ORDER BY start_date DESC) = 1
