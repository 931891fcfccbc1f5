-- Every non-empty line of the files that have a header, split into unquoted cells.
WITH lines AS (
    SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS record FROM extract_lines
), delimiters AS (
    SELECT delivery_id, file_name,
           len(string_split(record, ',')) AS commas, len(string_split(record, chr(9))) AS tabs,
           len(string_split(record, '|')) AS pipes,
           CASE WHEN contains(record, ';') THEN ';' WHEN commas >= tabs AND commas >= pipes THEN ','
                WHEN tabs >= pipes THEN chr(9) ELSE '|' END AS mark
    FROM lines
    WHERE line_no = 1 AND record <> ''
)
SELECT delivery_id, file_name, line_no, line_text, mark, [
    if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    FOR cell IN regexp_extract_all(mark || record, '[' || mark || ']("(?:[^"]|"")*"|[^' || mark || ']*)', 1)
] AS cells
FROM lines JOIN delimiters USING (delivery_id, file_name)
WHERE record <> ''
