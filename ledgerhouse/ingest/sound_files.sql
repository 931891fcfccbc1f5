-- The files that load when taken on their own.
-- uses: source_contract_check, extract_constraint_violations, extract_duplicate_keys
SELECT delivery_id, table_name FROM source_contract_check WHERE status = 'ok'
EXCEPT SELECT delivery_id, table_name FROM extract_constraint_violations
EXCEPT SELECT delivery_id, table_name FROM extract_duplicate_keys
