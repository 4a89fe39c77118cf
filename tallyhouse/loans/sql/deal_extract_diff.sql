-- uses: stage_loan_extracts
SELECT 'extract' AS side, * FROM (FROM stage_loan_extracts EXCEPT FROM deal_info)
UNION ALL
SELECT 'table', * FROM (FROM deal_info EXCEPT FROM stage_loan_extracts)
