-- The account version in force on each day.
-- uses: calendar
SELECT on_date, a.*
FROM calendar JOIN md_account_d a ON on_date BETWEEN data_actual_date AND data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY account_rk, on_date ORDER BY data_actual_date DESC) = 1
