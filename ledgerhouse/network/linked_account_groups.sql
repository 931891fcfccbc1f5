-- Every account takes the lowest label among its neighbours until none changes.
-- uses: posting_legs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT credit_account_rk AS a, debet_account_rk AS b FROM ft_posting_f
    INTERSECT
    SELECT debet_account_rk, credit_account_rk FROM ft_posting_f
), labels (account_rk, group_rk) USING KEY (account_rk) AS (
    SELECT DISTINCT account_rk, account_rk FROM posting_legs
    UNION ALL
    SELECT b, min(changed.group_rk)
    FROM labels changed
    JOIN links ON a = changed.account_rk
    JOIN recurring.labels known ON known.account_rk = b AND changed.group_rk < known.group_rk
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_rk) AS group_size FROM labels
