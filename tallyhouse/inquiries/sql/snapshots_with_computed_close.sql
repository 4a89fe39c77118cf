-- uses: account_balance
SELECT on_date, account_rk, currency_rk, coalesce(computed.balance_out, stored.balance_out) AS balance_out
FROM ft_balance_f stored FULL JOIN (FROM account_balance WHERE on_date = DATE '2018-01-31') computed USING (on_date, account_rk)
