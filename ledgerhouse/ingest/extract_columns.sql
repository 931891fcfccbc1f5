-- The columns of the six extracts, in order, each written as name:type[length][!required][*key].
WITH tables (load_order, table_name, columns) AS (VALUES
    (1, 'ft_balance_f', 'on_date:date!* account_rk:bigint!* currency_rk:bigint balance_out:money'),
    (2, 'ft_posting_f', 'oper_date:date! credit_account_rk:bigint! debet_account_rk:bigint! credit_amount:money
        debet_amount:money'),
    (3, 'md_account_d', 'data_actual_date:date!* data_actual_end_date:date! account_rk:bigint!* account_number:text20!
        char_type:text1! currency_rk:bigint! currency_code:text3!'),
    (4, 'md_currency_d', 'currency_rk:bigint!* data_actual_date:date!* data_actual_end_date:date currency_code:text3
        code_iso_char:text3'),
    (5, 'md_exchange_rate_d', 'data_actual_date:date!* data_actual_end_date:date currency_rk:bigint!*
        reduced_cource:rate code_iso_num:text3'),
    (6, 'md_ledger_account_s', 'chapter:text1 chapter_name:text16 section_number:int section_name:text22
        subsection_name:text21 ledger1_account:int ledger1_account_name:text47 ledger_account:bigint!*
        ledger_account_name:text153 characteristic:text1 start_date:date!* end_date:date')
), entries AS (
    SELECT *, unnest(items) AS entry, generate_subscripts(items, 1) AS column_no
    FROM (SELECT *, regexp_extract_all(columns, '\S+') AS items FROM tables)
)
SELECT load_order, table_name, table_name || '.csv' AS file_name, column_no, split_part(entry, ':', 1) AS column_name,
       regexp_extract(entry, ':([a-z]+)', 1) AS kind,
       TRY_CAST(regexp_extract(entry, ':text(\d+)', 1) AS INTEGER) AS width,
       contains(entry, '!') AS required, contains(entry, '*') AS in_key
FROM entries
