-- uses: accepted_rows
SELECT cell['deal_rk']::BIGINT AS deal_rk, cell['deal_num'] AS deal_num, cell['deal_name'] AS deal_name,
       cell['deal_sum']::DECIMAL(23, 8) AS deal_sum, cell['client_rk']::BIGINT AS client_rk,
       cell['account_rk']::BIGINT AS account_rk, cell['agreement_rk']::BIGINT AS agreement_rk,
       cell['deal_start_date']::DATE AS deal_start_date, cell['department_rk']::BIGINT AS department_rk,
       cell['product_rk']::BIGINT AS product_rk, cell['deal_type_cd'] AS deal_type_cd,
       cell['effective_from_date']::DATE AS effective_from_date, cell['effective_to_date']::DATE AS effective_to_date
FROM accepted_rows WHERE table_name = 'deal_info'
