-- uses: standing_reports
WITH months AS (
    SELECT DISTINCT office_id, from_date, to_date FROM standing_reports
), figures AS (
    SELECT office_id, from_date, to_date, chapter, ledger_account, characteristic, rule,
           sum(CASE rule WHEN 'rub' THEN balance_in_rub WHEN 'val' THEN balance_in_val ELSE balance_in_total END)
               AS opens,
           sum(CASE rule WHEN 'rub' THEN balance_out_rub WHEN 'val' THEN balance_out_val ELSE balance_out_total END)
               AS closes
    FROM standing_reports, (VALUES ('rub'), ('val'), ('total')) rules (rule)
    GROUP BY ALL
), compared AS (
    SELECT later.office_id, later.from_date, chapter, ledger_account, characteristic, rule,
           max(closes) FILTER (f.from_date = earlier.from_date) AS previous_closing,
           max(opens) FILTER (f.from_date = later.from_date) AS opening
    FROM months later
    JOIN months earlier ON earlier.office_id = later.office_id AND earlier.to_date + 1 = later.from_date
    JOIN figures f ON f.office_id = later.office_id AND f.from_date IN (earlier.from_date, later.from_date)
    GROUP BY ALL
)
SELECT *, coalesce(opening, 0) - coalesce(previous_closing, 0) AS gap FROM compared WHERE gap <> 0
UNION ALL BY NAME
SELECT office_id, from_date, 'no_previous_report' AS rule
FROM months m
WHERE from_date > (SELECT min(from_date) FROM months WHERE office_id = m.office_id)
  AND NOT EXISTS (FROM months WHERE office_id = m.office_id AND to_date + 1 = m.from_date)
