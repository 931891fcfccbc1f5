SELECT concat_ws(',', oper_date, credit_account_rk, debet_account_rk, array_to_string([
    CASE WHEN amount IS NULL THEN ''
         WHEN abs(amount) >= 0.000001 THEN CAST(amount AS VARCHAR)
         WHEN abs(amount) >= 0.0000001 THEN CAST(amount * 10000000 AS DECIMAL(2, 1)) || 'E-7'
         ELSE CAST(amount * 100000000 AS INTEGER) || 'E-8' END
    FOR amount IN [credit_amount, debet_amount]
], ',')) AS line_text
FROM ft_posting_f
