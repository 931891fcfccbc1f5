-- uses: form_101_corrected, chart_in_force
WITH levels AS (
    SELECT r.*, section_number, ledger1_account, unnest([1, 2, 3, 4]) AS depth
    FROM form_101_corrected r
    LEFT JOIN chart_in_force c ON c.ledger_account = r.ledger_account AND c.on_date = r.to_date
)
SELECT from_date, characteristic, ['total', 'chapter', 'section', 'ledger1'][depth] AS level,
       if(depth > 1, chapter, NULL) AS chapter, if(depth > 2, section_number, NULL) AS section_number,
       if(depth > 3, ledger1_account, NULL) AS ledger1_account,
       CAST(sum(coalesce(balance_in_total, 0)) AS DECIMAL(23, 8)) AS balance_in,
       CAST(sum(coalesce(turn_deb_total, 0)) AS DECIMAL(23, 8)) AS turn_deb,
       CAST(sum(coalesce(turn_cre_total, 0)) AS DECIMAL(23, 8)) AS turn_cre,
       CAST(sum(coalesce(balance_out_total, 0)) AS DECIMAL(23, 8)) AS balance_out
FROM levels
GROUP BY 1, 2, 3, 4, 5, 6
