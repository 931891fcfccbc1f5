-- A breadth-first search over pairs of an account and a day of arrival.
-- uses: transfers
WITH RECURSIVE arrivals (account_rk, arrived, hops) USING KEY (account_rk, arrived) AS (
    SELECT DISTINCT receiver, oper_date, 1 FROM transfers WHERE sender NOT IN (SELECT account_rk FROM md_account_d)
    UNION ALL
    SELECT DISTINCT receiver, oper_date, a.hops + 1
    FROM arrivals a
    JOIN transfers ON sender = a.account_rk AND oper_date >= a.arrived
    ANTI JOIN recurring.arrivals seen ON seen.account_rk = receiver AND seen.arrived = oper_date
)
SELECT account_rk, min(arrived) AS reached_on, min(hops) AS min_hops
FROM arrivals
WHERE account_rk IN (SELECT account_rk FROM md_account_d)
GROUP BY account_rk
