-- uses: merged_rows
SELECT cell['data_actual_date']::DATE AS data_actual_date, cell['data_actual_end_date']::DATE AS data_actual_end_date,
       cell['account_rk']::BIGINT AS account_rk, cell['account_number'] AS account_number, cell['char_type'] AS char_type,
       cell['currency_rk']::BIGINT AS currency_rk, cell['currency_code'] AS currency_code
FROM merged_rows WHERE table_name = 'md_account_d'
