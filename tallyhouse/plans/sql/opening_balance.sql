-- uses: rate_days
SELECT on_date, account_rk, balance_out, (balance_out * coalesce(rate, 1.0))::DECIMAL(23, 8) AS balance_out_rub
FROM ft_balance_f LEFT JOIN rate_days USING (on_date, currency_rk)
WHERE on_date = DATE '2017-12-31'
