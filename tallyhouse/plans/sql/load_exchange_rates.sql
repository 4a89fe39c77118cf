-- uses: merged_rows
SELECT cell['data_actual_date']::DATE AS data_actual_date, cell['data_actual_end_date']::DATE AS data_actual_end_date,
       cell['currency_rk']::BIGINT AS currency_rk, cell['reduced_cource']::DECIMAL(14, 8) AS reduced_cource,
       cell['code_iso_num'] AS code_iso_num
FROM merged_rows WHERE table_name = 'md_exchange_rate_d'
