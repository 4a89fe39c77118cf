-- uses: stage_loan_extracts
SELECT * FROM stage_loan_extracts
