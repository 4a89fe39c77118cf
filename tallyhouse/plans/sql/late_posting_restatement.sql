-- uses: balance_states
SELECT on_date, account_rk, o.balance_out AS old_balance, n.balance_out AS new_balance,
       (n.balance_out - o.balance_out)::DECIMAL(23, 8) AS balance_change,
       o.balance_out_rub AS old_balance_rub, n.balance_out_rub AS new_balance_rub
FROM balance_states o JOIN balance_states n USING (on_date, account_rk)
WHERE n.with_late AND NOT o.with_late AND o.balance_out <> n.balance_out AND on_date <= DATE '2018-01-31'
