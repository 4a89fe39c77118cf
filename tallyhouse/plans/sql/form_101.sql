-- uses: form_101_periods
SELECT * FROM form_101_periods WHERE to_date = DATE '2018-01-31'
