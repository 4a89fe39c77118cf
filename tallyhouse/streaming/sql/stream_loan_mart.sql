-- uses: loan_holiday_info
SELECT * FROM loan_holiday_info
