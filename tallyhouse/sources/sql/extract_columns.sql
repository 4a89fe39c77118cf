-- The columns of every table that has extracts, with the rules that its load enforces.
WITH
declared AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns
    WHERE table_name IN ('ft_posting_f', 'ft_balance_f', 'md_account_d', 'md_exchange_rate_d', 'md_ledger_account_s',
                         'deal_info', 'product_info', 'dict_currency')
    UNION ALL
    SELECT 'md_currency_d',
           unnest(['currency_rk', 'data_actual_date', 'data_actual_end_date', 'currency_code', 'code_iso_char']),
           unnest(['BIGINT', 'DATE', 'DATE', 'VARCHAR', 'VARCHAR'])
),
table_keys(table_name, key_columns) AS (
    VALUES ('ft_balance_f', ['on_date', 'account_rk']), ('md_account_d', ['data_actual_date', 'account_rk']),
           ('md_currency_d', ['currency_rk', 'data_actual_date']), ('md_exchange_rate_d', ['data_actual_date', 'currency_rk']),
           ('md_ledger_account_s', ['ledger_account', 'start_date'])
)
SELECT table_name, column_name, data_type, table_name[:3] IN ('ft_', 'md_') AS is_core,
       coalesce(list_contains(key_columns, column_name), false) AS is_key,
       is_key OR table_name = 'md_account_d'
           OR column_name IN ('oper_date', 'credit_account_rk', 'debet_account_rk', 'ledger_account_name') AS is_required,
       CASE WHEN is_core AND data_type = 'VARCHAR' AND column_name <> 'ledger_account_name' THEN coalesce(MAP {
           'account_number': 20, 'currency_code': 3, 'code_iso_char': 3, 'code_iso_num': 3, 'chapter_name': 16,
           'section_name': 22, 'subsection_name': 21, 'ledger1_account_name': 47, 'pair_account': 5
       }[column_name], 1) END AS max_length
FROM declared LEFT JOIN table_keys USING (table_name)
