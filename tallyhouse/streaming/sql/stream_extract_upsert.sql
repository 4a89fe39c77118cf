-- uses: load_accounts, row_sources
SELECT a.*, max(file_no) AS source_file_no
FROM load_accounts a JOIN row_sources ON table_name = 'md_account_d' AND row_key = [account_rk::VARCHAR, data_actual_date::VARCHAR]
GROUP BY ALL
