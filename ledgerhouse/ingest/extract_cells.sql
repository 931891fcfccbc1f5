-- One row per data line and column of the readable files: the raw cell, the trimmed cell and its value as text.
-- uses: extract_columns, extract_records, source_contract_check
WITH raw AS (
    SELECT c.*, d.delivery_id, d.line_no, d.line_text,
           nullif(d.cells[len(h.cells) + 1 - list_position(list_reverse(h.cells), column_name)], '') AS raw_cell
    FROM source_contract_check s
    JOIN extract_columns c USING (table_name)
    JOIN extract_records h ON h.delivery_id = s.delivery_id AND h.file_name = c.file_name AND h.line_no = 1
    JOIN extract_records d ON d.delivery_id = s.delivery_id AND d.file_name = c.file_name AND d.line_no <> 1
    WHERE status = 'ok'
), trimmed AS (
    SELECT *, nullif(regexp_replace(raw_cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS cell FROM raw
)
SELECT *, CASE
    WHEN kind = 'text' THEN cell
    WHEN kind = 'date' THEN nullif(regexp_extract(CAST(CAST(CASE
        WHEN regexp_full_match(cell, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(cell, '%d.%m.%Y')
        WHEN regexp_full_match(cell, '\d{4}-\d\d?-\d\d?') THEN try_strptime(cell, '%Y-%m-%d')
        WHEN regexp_full_match(cell, '\d\d?-\d\d?-\d{4}') THEN try_strptime(cell, '%d-%m-%Y')
        WHEN regexp_full_match(cell, '\d{8}') THEN try_strptime(cell, '%Y%m%d')
        WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') THEN try_strptime(cell, '%m/%d/%Y')
    END AS DATE) AS VARCHAR), '^[\d-]+$'), '')
    WHEN kind IN ('int', 'bigint') AND NOT regexp_full_match(cell, '[+-]?\d+(\.0*)?') THEN NULL
    WHEN kind = 'int' THEN CAST(TRY_CAST(cell AS INTEGER) AS VARCHAR)
    WHEN kind = 'bigint' THEN CAST(TRY_CAST(cell AS BIGINT) AS VARCHAR)
    WHEN NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN NULL
    WHEN abs(TRY_CAST(cell AS DOUBLE)) < 1e-9 THEN '0'
    WHEN kind = 'money' THEN CAST(TRY_CAST(cell AS DECIMAL(23, 8)) AS VARCHAR)
    WHEN kind = 'rate' THEN CAST(TRY_CAST(cell AS DECIMAL(14, 8)) AS VARCHAR)
END AS value
FROM trimmed
