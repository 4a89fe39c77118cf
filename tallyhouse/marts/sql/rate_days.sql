-- The rate in force on each day.
-- uses: calendar
SELECT on_date, currency_rk, reduced_cource AS rate
FROM calendar JOIN md_exchange_rate_d
  ON data_actual_date <= on_date AND coalesce(data_actual_end_date > on_date, true)
QUALIFY row_number() OVER (PARTITION BY currency_rk, on_date ORDER BY data_actual_date DESC) = 1
