SELECT deal_rk, valid_from, valid_to, same_start, deal_sum, product_rk,
       (
           SELECT min(p.product_name) FROM product_info p
           WHERE p.product_rk = m.product_rk AND valid_from BETWEEN effective_from_date AND coalesce(effective_to_date, valid_from)
       ) AS product_name,
       loan_holiday_type_cd, loan_holiday_start_date
FROM (
    SELECT deal_rk, greatest(d.effective_from_date, h.effective_from_date) AS valid_from,
           least(d.effective_to_date, h.effective_to_date) AS valid_to,
           d.effective_from_date = h.effective_from_date AS same_start,
           deal_sum, product_rk, loan_holiday_type_cd, loan_holiday_start_date
    FROM (SELECT DISTINCT * FROM deal_info) d JOIN (SELECT DISTINCT * FROM loan_holiday) h USING (deal_rk)
) m
WHERE same_start IS NOT NULL AND valid_from <= coalesce(valid_to, valid_from)
