-- uses: stage_loan_extracts
WITH
unrivalled AS (
    SELECT side, deal_rk, effective_from_date, COLUMNS(* EXCLUDE (side, deal_rk, effective_from_date))::VARCHAR
    FROM (SELECT 'extract' AS side, * FROM stage_loan_extracts UNION SELECT 'table', * FROM deal_info)
    QUALIFY count(*) OVER (PARTITION BY side, deal_rk, effective_from_date) = 1
),
cells AS (
    FROM unrivalled UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (side, deal_rk, effective_from_date))))
)
SELECT deal_rk, effective_from_date, column_name, s.text AS stored_value, e.text AS extract_value
FROM cells s JOIN cells e USING (deal_rk, effective_from_date, column_name)
WHERE s.side = 'table' AND e.side = 'extract' AND s.text IS DISTINCT FROM e.text
