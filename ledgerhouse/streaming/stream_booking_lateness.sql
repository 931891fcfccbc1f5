SELECT date_trunc('hour', booked_at) AS hour_start, count(*) AS messages, count(*) - count(oper_date) AS undated,
       count(*) FILTER (days_back > 0) AS backdated,
       CAST(max(days_back) FILTER (days_back > 0) AS INTEGER) AS max_days_back
FROM (SELECT DISTINCT *, CAST(booked_at AS DATE) - oper_date AS days_back FROM posting_feed)
GROUP BY ALL
