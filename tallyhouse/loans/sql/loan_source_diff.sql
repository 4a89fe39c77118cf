-- uses: deal_extract_diff, extracted_products, extracted_currency_names
SELECT * EXCLUDE (effective_from_date, effective_to_date), effective_from_date, effective_to_date FROM (
    SELECT 'deal_info' AS table_name, * FROM deal_extract_diff
    UNION ALL BY NAME SELECT 'product_info' AS table_name, 'extract' AS side, * FROM (FROM extracted_products EXCEPT FROM product_info)
    UNION ALL BY NAME SELECT 'product_info' AS table_name, 'table' AS side, * FROM (FROM product_info EXCEPT FROM extracted_products)
    UNION ALL BY NAME SELECT 'dict_currency' AS table_name, 'extract' AS side, * FROM (FROM extracted_currency_names EXCEPT FROM dict_currency)
    UNION ALL BY NAME SELECT 'dict_currency' AS table_name, 'table' AS side, * FROM (FROM dict_currency EXCEPT FROM extracted_currency_names)
)
