-- One step of the recursion tries the next import, and carries on the keys that the copy then holds.
-- uses: source_contract_check, extract_constraint_violations, extract_duplicate_keys, load_accounts
WITH RECURSIVE delivered AS (
    SELECT delivery_id, coalesce(max(rule), max(if(copies > 1, 'repeated_key', NULL))) AS fault
    FROM source_contract_check
    LEFT JOIN extract_constraint_violations USING (delivery_id, table_name)
    LEFT JOIN extract_duplicate_keys USING (delivery_id, table_name)
    WHERE table_name = 'md_account_d' AND status = 'ok'
    GROUP BY delivery_id
), imports AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY delivery_id NULLS FIRST) AS step, delivery_id, fault, coalesce(keys, []) AS keys
    FROM (
        SELECT delivery_id, fault, keys
        FROM delivered
        LEFT JOIN (
            SELECT delivery_id, list(account_rk || ' ' || data_actual_date) AS keys FROM load_accounts GROUP BY ALL
        ) USING (delivery_id)
        UNION ALL
        SELECT NULL,
               CASE WHEN bool_or('' IN (account_number, char_type, currency_code)) THEN 'not_null'
                    WHEN bool_or(length(account_number) > 20 OR length(char_type) > 1 OR length(currency_code) > 3)
                        THEN 'max_length' END,
               list(account_rk || ' ' || data_actual_date)
        FROM md_account_d
    )
), tried (step, delivery_id, status, held) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, []::VARCHAR[]
    UNION ALL
    SELECT i.step, i.delivery_id, coalesce(fault, if(list_has_any(held, keys), 'key_exists', 'accepted')),
           if(fault IS NULL AND NOT list_has_any(held, keys), held || keys, held)
    FROM tried t JOIN imports i ON i.step = t.step + 1
)
SELECT delivery_id, status, len(held) AS rows_after FROM tried WHERE step > 0
