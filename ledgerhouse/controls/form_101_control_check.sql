-- uses: form_101_corrected, unposted_balance_moves, account_turnover_corrected, accounts_in_force
WITH parts (on_date, ledger_account, characteristic, gap, explained, tolerance) AS (
    SELECT from_date, ledger_account, characteristic,
           balance_out_total - balance_in_total - if(characteristic = 'А', 1, -1) * (turn_deb_total - turn_cre_total),
           0, 0
    FROM (SELECT from_date, ledger_account, characteristic, coalesce(COLUMNS('_total$'), 0) FROM form_101_corrected)
    UNION ALL
    SELECT on_date, from_ledger, from_type, 0, -amount_rub, 0 FROM unposted_balance_moves
    UNION ALL
    SELECT on_date, to_ledger, to_type, 0, amount_rub, 0 FROM unposted_balance_moves
    UNION ALL
    SELECT on_date, ledger_account, char_type, 0, 0, 0.005
    FROM account_turnover_corrected JOIN accounts_in_force USING (account_rk, on_date)
), lines AS (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS from_date, ledger_account, characteristic,
           CAST(sum(gap) AS DECIMAL(23, 8)) AS gap, CAST(sum(explained) AS DECIMAL(23, 8)) AS explained,
           CAST(sum(gap - explained) AS DECIMAL(23, 8)) AS residue, CAST(sum(tolerance) AS DECIMAL(23, 8)) AS tolerance
    FROM parts
    WHERE characteristic IN ('А', 'П') AND on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
    GROUP BY ALL
)
SELECT *, abs(residue) > tolerance AS is_error FROM lines WHERE greatest(abs(gap), abs(residue)) > tolerance
