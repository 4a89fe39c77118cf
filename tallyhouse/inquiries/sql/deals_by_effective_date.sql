SELECT effective_from_date, deal_rk, row_number() OVER (ORDER BY effective_from_date NULLS LAST, deal_rk NULLS LAST) AS row_no
FROM deal_info
