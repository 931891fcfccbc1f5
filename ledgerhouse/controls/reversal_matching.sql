-- One step of the recursion serves the next reversal of each kind.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, credit_amount < 0 AS is_reversal,
           concat_ws(' ', credit_account_rk, debet_account_rk, abs(credit_amount),
                     if(credit_amount < 0, -debet_amount, debet_amount)) AS kind,
           row_number() OVER (PARTITION BY kind, is_reversal ORDER BY oper_date) AS turn
    FROM ft_posting_f
    WHERE credit_amount <> 0
), served AS (
    SELECT DISTINCT kind, 0 AS turn, 0 AS taken, CAST(NULL AS DATE) AS original_date FROM numbered WHERE is_reversal
    UNION ALL
    SELECT s.kind, s.turn + 1, s.taken + if(o.turn IS NULL, 0, 1), o.oper_date
    FROM served s
    JOIN numbered r ON r.is_reversal AND r.kind = s.kind AND r.turn = s.turn + 1
    LEFT JOIN numbered o
      ON NOT o.is_reversal AND o.kind = s.kind AND o.turn = s.taken + 1 AND o.oper_date <= r.oper_date
)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, original_date
FROM numbered JOIN served USING (kind, turn)
WHERE is_reversal
