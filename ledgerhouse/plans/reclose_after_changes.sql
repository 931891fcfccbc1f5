-- uses: form_101, merged_report, truncated_report, reloaded_report
SELECT 'initial' AS stage, * FROM form_101
UNION ALL SELECT 'merged', * FROM merged_report
UNION ALL SELECT 'truncated', * FROM truncated_report
UNION ALL SELECT 'reloaded', * FROM reloaded_report
