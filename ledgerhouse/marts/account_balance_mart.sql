-- One step of the recursion closes one day.
-- uses: seed_balance_mart, account_turnover_mart
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT on_date, account_rk,
           coalesce(debet_amount, 0) - coalesce(credit_amount, 0) AS net,
           coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0) AS net_rub
    FROM account_turnover_mart
    QUALIFY row_number() OVER (
        PARTITION BY on_date, account_rk ORDER BY credit_amount, credit_amount_rub, debet_amount, debet_amount_rub
    ) = 1
), mart AS (
    SELECT * FROM seed_balance_mart
    UNION ALL
    SELECT p.on_date + 1, p.account_rk,
           CAST(round(p.balance_out + coalesce(if(char_type = 'А', net, -net), 0), 2) AS DECIMAL(23, 8)),
           CAST(round(p.balance_out_rub + coalesce(if(char_type = 'А', net_rub, -net_rub), 0), 2) AS DECIMAL(23, 8))
    FROM (
        SELECT * FROM mart
        QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY balance_out, balance_out_rub) = 1
    ) p
    JOIN md_account_d a
      ON a.account_rk = p.account_rk AND p.on_date + 1 BETWEEN data_actual_date AND data_actual_end_date
    LEFT JOIN moves m ON m.account_rk = p.account_rk AND m.on_date = p.on_date + 1
    WHERE p.on_date < DATE '2018-03-31' AND p.balance_out IS NOT NULL AND char_type IN ('А', 'П')
)
SELECT * FROM mart
