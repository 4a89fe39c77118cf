SELECT deal_rk, product_rk, effective_from_date, product_name
FROM deal_info LEFT JOIN product_info USING (product_rk, effective_from_date)
