-- The files whose first line lists distinct report columns.
-- uses: report_records
SELECT report_id, revision, cells AS header
FROM report_records
WHERE line_no = 1 AND list_unique(cells) = len(cells) AND list_bool_and([
    cell IN ('from_date', 'to_date', 'chapter', 'ledger_account', 'characteristic')
    OR regexp_full_match(cell, '(balance_in|turn_deb|turn_cre|balance_out)_(rub|val|total)')
    FOR cell IN cells
])
