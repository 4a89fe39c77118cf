-- uses: stage_loan_extracts
FROM deal_info UNION ALL FROM stage_loan_extracts
