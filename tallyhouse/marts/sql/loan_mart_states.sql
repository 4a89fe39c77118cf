-- The loan-holiday mart from the stored sources and from the repaired ones.
-- uses: stage_loan_extracts, extracted_products
WITH
deals AS (
    SELECT unnest([true, false]) AS repaired, * FROM deal_info
    UNION ALL
    SELECT true, * FROM (FROM stage_loan_extracts EXCEPT FROM deal_info)
),
products AS (
    SELECT unnest([true, false]) AS repaired, * FROM product_info
    UNION ALL
    SELECT true, * FROM (FROM extracted_products EXCEPT FROM product_info)
)
SELECT d.repaired, d.deal_rk, h.effective_from_date, h.effective_to_date, agreement_rk, account_rk, client_rk,
       department_rk, d.product_rk, product_name, deal_type_cd, deal_start_date, deal_name, deal_num AS deal_number,
       deal_sum, COLUMNS('^loan_holiday_')
FROM deals d
LEFT JOIN loan_holiday h ON h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date
LEFT JOIN products p
  ON p.repaired = d.repaired AND p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date
