-- uses: legs
SELECT oper_date, account_rk, side, amount, currency_rk
FROM legs JOIN (FROM ft_balance_f QUALIFY on_date = max(on_date) OVER (PARTITION BY account_rk)) USING (account_rk)
