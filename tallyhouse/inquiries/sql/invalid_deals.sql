SELECT *, CASE WHEN deal_rk IS NULL THEN 'has_key'
               WHEN coalesce(deal_sum, 0) <= 0 THEN 'positive_sum'
               WHEN effective_from_date IS NULL OR effective_to_date < effective_from_date THEN 'date_order' END AS failed_rule
FROM deal_info WHERE failed_rule IS NOT NULL
