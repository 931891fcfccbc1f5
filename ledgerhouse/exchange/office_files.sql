SELECT office_id AS report_id, filing_no AS revision, line_no, line_text FROM office_report_lines
