SELECT deal_rk, loan_holiday_start_date,
       coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date, loan_holiday_last_possible_date) AS end_date
FROM loan_holiday
