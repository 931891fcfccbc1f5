-- uses: report_headers, report_cells
SELECT report_id, revision, first(if(miscounted, 'cell_count', 'value') ORDER BY line_no) AS reason,
       min(line_no) AS first_line_no,
       first(if(miscounted, NULL, column_name) ORDER BY line_no, column_no) AS column_name,
       count(DISTINCT line_no) AS bad_lines
FROM report_cells
WHERE miscounted OR (cell <> '' AND value IS NULL)
GROUP BY report_id, revision
UNION ALL
SELECT DISTINCT report_id, revision, 'header', 1, NULL, 1
FROM report_lines ANTI JOIN report_headers USING (report_id, revision)
