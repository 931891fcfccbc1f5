-- uses: import_report_files, accepted_report_files
SELECT * FROM import_report_files
SEMI JOIN (SELECT report_id, max(revision) AS revision FROM accepted_report_files GROUP BY ALL)
    USING (report_id, revision)
