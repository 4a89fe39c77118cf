-- uses: merged_rows
SELECT cell['currency_rk']::BIGINT AS currency_rk, cell['data_actual_date']::DATE AS data_actual_date,
       cell['data_actual_end_date']::DATE AS data_actual_end_date, cell['currency_code'] AS currency_code,
       cell['code_iso_char'] AS code_iso_char
FROM merged_rows WHERE table_name = 'md_currency_d'
