-- uses: accepted_rows
SELECT cell['product_rk']::BIGINT AS product_rk, cell['product_name'] AS product_name,
       cell['effective_from_date']::DATE AS effective_from_date, cell['effective_to_date']::DATE AS effective_to_date
FROM accepted_rows WHERE table_name = 'product_info'
