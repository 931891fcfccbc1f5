-- uses: postings_in_roubles
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT debet_account_rk AS sender, credit_account_rk AS receiver,
           sum(credit_amount_rub) / sum(sum(credit_amount_rub)) OVER (PARTITION BY debet_account_rk) AS share
    FROM postings_in_roubles
    WHERE credit_amount_rub > 0 AND credit_account_rk <> debet_account_rk
    GROUP BY debet_account_rk, credit_account_rk
), scores AS (
    SELECT 0 AS step, account_rk, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM (SELECT sender AS account_rk FROM edges UNION SELECT receiver FROM edges)
    UNION ALL
    SELECT step + 1, account_rk, n, 0.15 / n + 0.85 * (
        coalesce(received, 0) + sum(if(account_rk IN (SELECT sender FROM edges), 0, score)) OVER () / n
    )
    FROM scores
    LEFT JOIN (
        SELECT receiver, sum(score * share) AS received FROM scores JOIN edges ON sender = account_rk GROUP BY ALL
    ) ON receiver = account_rk
    WHERE step < 20
)
SELECT account_rk, score FROM scores WHERE step = 20
