-- uses: account_balance, account_days, rate_days
SELECT on_date, account_rk, balance_out, (balance_out * coalesce(rate, 1.0))::DECIMAL(23, 8) AS balance_out_rub
FROM account_balance
JOIN account_days USING (on_date, account_rk)
LEFT JOIN (SELECT currency_rk, rate FROM rate_days WHERE on_date = DATE '2018-01-02') USING (currency_rk)
