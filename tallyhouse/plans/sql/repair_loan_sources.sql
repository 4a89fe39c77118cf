-- uses: stage_loan_extracts, extracted_products, extracted_currency_names
WITH counted(table_name, effective_from_date, kind) AS (
    SELECT 'deal_info', effective_from_date, 'stored' FROM deal_info
    UNION ALL SELECT 'deal_info', effective_from_date, 'added' FROM (FROM stage_loan_extracts EXCEPT FROM deal_info)
    UNION ALL SELECT 'deal_info', effective_from_date, 'only' FROM (FROM deal_info EXCEPT FROM stage_loan_extracts)
    UNION ALL SELECT 'product_info', effective_from_date, 'stored' FROM product_info
    UNION ALL SELECT 'product_info', effective_from_date, 'added' FROM (FROM extracted_products EXCEPT FROM product_info)
    UNION ALL SELECT 'product_info', effective_from_date, 'only' FROM (FROM product_info EXCEPT FROM extracted_products)
    UNION ALL SELECT 'dict_currency', effective_from_date, 'stored' FROM dict_currency
    UNION ALL SELECT 'dict_currency', effective_from_date, 'added' FROM (FROM extracted_currency_names EXCEPT FROM dict_currency)
    UNION ALL SELECT 'dict_currency', effective_from_date, 'only' FROM (FROM dict_currency EXCEPT FROM extracted_currency_names)
)
SELECT table_name, effective_from_date, count(*) FILTER (kind = 'stored') AS rows_before,
       count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind = 'only') AS rows_only_stored,
       count(*) FILTER (kind <> 'only') AS rows_after
FROM counted GROUP BY ALL
