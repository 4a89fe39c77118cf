-- uses: stage_loan_extracts
FROM stage_loan_extracts EXCEPT FROM deal_info
