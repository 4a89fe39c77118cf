-- uses: legs, account_days
SELECT account_rk, account_number, last_oper_date, (a.on_date - last_oper_date)::INT AS idle_days,
       s.on_date AS snapshot_date, balance_out AS snapshot_balance
FROM account_days a
LEFT JOIN (
    SELECT account_rk, max(oper_date) AS last_oper_date FROM legs WHERE oper_date <= DATE '2018-02-28' GROUP BY ALL
) USING (account_rk)
LEFT JOIN (
    FROM ft_balance_f WHERE on_date <= DATE '2018-02-28' QUALIFY on_date = max(on_date) OVER (PARTITION BY account_rk)
) s USING (account_rk)
WHERE a.on_date = DATE '2018-02-28' AND coalesce(last_oper_date < DATE '2018-01-30', true)
