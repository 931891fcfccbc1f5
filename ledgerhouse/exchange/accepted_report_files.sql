-- uses: report_import_errors
SELECT report_id, revision FROM report_lines EXCEPT SELECT report_id, revision FROM report_import_errors
