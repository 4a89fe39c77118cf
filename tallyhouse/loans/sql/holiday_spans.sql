-- The distinct holidays that have at least one day.
SELECT DISTINCT deal_rk, loan_holiday_start_date AS start_date,
       coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date) AS end_date
FROM loan_holiday WHERE start_date <= end_date
