-- uses: import_report_files, accepted_report_files
WITH sums AS (
    SELECT report_id, revision, struct_pack(from_date, to_date, chapter, ledger_account, characteristic) AS label,
           measure, CAST(sum(amount) AS DECIMAL(23, 8)) AS amount
    FROM (UNPIVOT import_report_files ON COLUMNS('_(rub|val|total)$') INTO NAME measure VALUE amount)
    GROUP BY ALL
), pairs AS (
    SELECT n.report_id, n.revision, max(o.revision) AS previous_revision
    FROM accepted_report_files n
    JOIN accepted_report_files o ON o.report_id = n.report_id AND o.revision < n.revision
    GROUP BY ALL
)
SELECT report_id, revision, previous_revision, unnest(label), measure, old_value, new_value
FROM (
    SELECT p.*, label, measure, amount AS old_value
    FROM pairs p JOIN sums s ON s.report_id = p.report_id AND s.revision = p.previous_revision
)
FULL JOIN (SELECT p.*, label, measure, amount AS new_value FROM pairs p JOIN sums USING (report_id, revision))
    USING (report_id, revision, previous_revision, label, measure)
WHERE old_value IS DISTINCT FROM new_value
