-- uses: chart_by_prefix
WITH checked AS (
    SELECT a.account_rk, a.data_actual_date, [
        if(NOT regexp_full_match(account_number, '[0-9]{20}'), 'bad_number', NULL),
        if(char_type NOT IN ('А', 'П'), 'bad_type', NULL),
        if(l.start_date IS NULL, 'unknown_ledger', NULL),
        if(l.characteristic <> char_type, 'type_mismatch', NULL),
        if(c.currency_rk IS NULL, 'unknown_currency', NULL),
        if(c.currency_code <> a.currency_code, 'code_mismatch', NULL)
    ] AS rules
    FROM md_account_d a
    LEFT JOIN chart_by_prefix l ON l.ledger_account = left(account_number, 5)
     AND a.data_actual_date BETWEEN l.start_date AND coalesce(l.end_date, 'infinity')
    LEFT JOIN md_currency_d c ON c.currency_rk = a.currency_rk
     AND a.data_actual_date BETWEEN c.data_actual_date AND coalesce(c.data_actual_end_date, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY a.account_rk, a.data_actual_date ORDER BY l.start_date DESC, c.data_actual_date DESC
    ) = 1
)
SELECT * FROM (SELECT account_rk, data_actual_date, unnest(rules) AS rule FROM checked) WHERE rule IS NOT NULL
