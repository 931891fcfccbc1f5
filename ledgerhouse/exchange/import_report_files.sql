-- uses: report_cells, accepted_report_files
WITH lines AS (
    PIVOT (FROM report_cells JOIN accepted_report_files USING (report_id, revision))
    ON column_name IN (
        'from_date', 'to_date', 'chapter', 'ledger_account', 'characteristic',
        'balance_in_rub', 'balance_in_val', 'balance_in_total', 'turn_deb_rub', 'turn_deb_val', 'turn_deb_total',
        'turn_cre_rub', 'turn_cre_val', 'turn_cre_total', 'balance_out_rub', 'balance_out_val', 'balance_out_total'
    )
    USING first(value)
    GROUP BY report_id, revision, line_no
)
SELECT report_id, revision, line_no, CAST(COLUMNS('_date$') AS DATE), chapter, ledger_account, characteristic,
       CAST(COLUMNS('_(rub|val|total)$') AS DECIMAL(23, 8))
FROM lines
