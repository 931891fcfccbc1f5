-- One row per cell of the data lines under a right header, with its value as text.
-- uses: report_records, report_headers
SELECT *, CASE
    WHEN column_name IN ('chapter', 'ledger_account', 'characteristic') THEN nullif(cell, '')
    WHEN column_name IN ('from_date', 'to_date') THEN if(
        regexp_full_match(cell, ' *\d{4}-\d\d-\d\d *') AND NOT contains(cell, '0000'),
        CAST(TRY_CAST(cell AS DATE) AS VARCHAR), NULL
    )
    WHEN NOT regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN NULL
    WHEN abs(TRY_CAST(cell AS DOUBLE)) < 1e-9 THEN '0'
    ELSE CAST(TRY_CAST(cell AS DECIMAL(23, 8)) AS VARCHAR)
END AS value
FROM (
    SELECT report_id, revision, line_no, line_text = '' OR len(cells) <> len(header) AS miscounted,
           unnest(header) AS column_name, unnest(cells) AS cell, generate_subscripts(header, 1) AS column_no
    FROM report_records JOIN report_headers USING (report_id, revision)
    WHERE line_no <> 1
)
