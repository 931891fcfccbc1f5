-- uses: standing_reports
SELECT from_date, to_date, chapter, ledger_account, characteristic, sum(COLUMNS('_(rub|val|total)$')),
       count(DISTINCT office_id) AS offices
FROM standing_reports
GROUP BY ALL
