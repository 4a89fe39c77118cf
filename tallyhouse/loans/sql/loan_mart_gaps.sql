WITH all_rows AS (
    SELECT 'deal' AS kind, effective_from_date,
           (SELECT count(*) FROM loan_holiday h WHERE h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date)
               AS matches,
           (SELECT count(*) FROM product_info p WHERE p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date)
               AS products
    FROM deal_info d
    UNION ALL
    SELECT 'holiday', effective_from_date,
           (SELECT count(*) FROM deal_info d WHERE h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date), NULL
    FROM loan_holiday h
    UNION ALL
    SELECT 'product', effective_from_date, NULL, NULL FROM product_info
)
SELECT effective_from_date, count(*) FILTER (kind = 'deal') AS deal_rows, count(*) FILTER (kind = 'holiday') AS holiday_rows,
       count(*) FILTER (kind = 'product') AS product_rows, count(*) FILTER (products = 0) AS deals_without_product,
       count(*) FILTER (kind = 'holiday' AND matches = 0) AS holidays_without_deal,
       count(*) FILTER (kind = 'deal' AND greatest(matches, products) > 1) AS deals_multiplied,
       sum(if(kind = 'deal', greatest(matches, 1) * greatest(products, 1), 0))::BIGINT AS mart_rows
FROM all_rows GROUP BY ALL
