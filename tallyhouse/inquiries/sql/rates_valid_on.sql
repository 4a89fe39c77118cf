SELECT r.*, (SELECT count(DISTINCT account_rk) FROM md_account_d a WHERE a.currency_rk = r.currency_rk) AS accounts
FROM md_exchange_rate_d r
WHERE data_actual_date <= DATE '2018-01-31' AND coalesce(data_actual_end_date > DATE '2018-01-31', true)
