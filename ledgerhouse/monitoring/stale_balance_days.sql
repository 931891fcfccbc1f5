WITH days AS (
    SELECT CAST(range AS DATE) AS on_date, count(DISTINCT start_time) AS builds, max(start_time) AS last_built
    FROM range(DATE '2017-12-31', DATE '2018-04-01', INTERVAL 1 DAY)
    LEFT JOIN etl_logs ON status = 'ok' AND process_name = strftime(range, 'P_FILL_ACCOUNT_BALANCE for %Y-%m-%d')
    GROUP BY ALL
), states AS (
    SELECT d.*, CASE WHEN d.builds = 0 THEN 'missing' WHEN p.last_built > d.last_built THEN 'stale'
                     ELSE 'built' END AS state
    FROM days d LEFT JOIN days p ON p.on_date = d.on_date - 1
)
SELECT *, EXISTS (SELECT 1 FROM states e WHERE e.on_date <= s.on_date AND e.state <> 'built') AS must_rerun
FROM states s
