-- Each office's rows for a month in its highest accepted filing that has any.
-- uses: import_report_files
-- with: report_lines = office_files
SELECT report_id AS office_id, * EXCLUDE (report_id)
FROM import_report_files
WHERE day(from_date) = 1 AND to_date = last_day(from_date)
QUALIFY revision = max(revision) OVER (PARTITION BY report_id, from_date)
