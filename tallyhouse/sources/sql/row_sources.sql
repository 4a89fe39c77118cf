-- The accepted rows of tables with a key, and their stored rows in the same shape with a null file number.
-- uses: accepted_rows
WITH
stored AS (
    SELECT 'ft_balance_f' AS table_name, [account_rk::VARCHAR, on_date::VARCHAR] AS row_key, COLUMNS(*)::VARCHAR
    FROM ft_balance_f
    UNION ALL BY NAME
    SELECT 'md_account_d' AS table_name, [account_rk::VARCHAR, data_actual_date::VARCHAR] AS row_key, COLUMNS(*)::VARCHAR
    FROM md_account_d
    UNION ALL BY NAME
    SELECT 'md_exchange_rate_d' AS table_name, [currency_rk::VARCHAR, data_actual_date::VARCHAR] AS row_key, COLUMNS(*)::VARCHAR
    FROM md_exchange_rate_d
    UNION ALL BY NAME
    SELECT 'md_ledger_account_s' AS table_name, [ledger_account::VARCHAR, start_date::VARCHAR] AS row_key, COLUMNS(*)::VARCHAR
    FROM md_ledger_account_s
)
SELECT table_name, NULL::BIGINT AS file_no, row_key, map_from_entries(list((column_name, text))) AS cell
FROM (UNPIVOT stored ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE text)
GROUP BY table_name, row_key
UNION ALL
SELECT * FROM accepted_rows WHERE row_key IS NOT NULL
