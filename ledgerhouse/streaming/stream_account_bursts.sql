WITH gaps AS (
    SELECT *, booked_at > lag(booked_at) OVER (PARTITION BY debet_account_rk ORDER BY booked_at)
                          + INTERVAL 30 MINUTE AS gap
    FROM (SELECT DISTINCT * FROM posting_feed WHERE debet_account_rk IS NOT NULL)
), bursts AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY debet_account_rk ORDER BY booked_at) AS burst FROM gaps
)
SELECT debet_account_rk AS account_rk, min(booked_at) AS first_at, max(booked_at) AS last_at, count(*) AS messages,
       CAST(sum(debet_amount) AS DECIMAL(23, 8)) AS debet_amount
FROM bursts
GROUP BY debet_account_rk, burst
HAVING messages >= 5
