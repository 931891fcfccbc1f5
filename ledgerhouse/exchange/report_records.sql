-- Every line of the report files, split into unquoted cells.
SELECT *, [
    if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
] AS cells
FROM report_lines
