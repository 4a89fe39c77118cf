SELECT on_date, account_rk, (balance_out * 0.001)::DECIMAL(23, 8) AS r_balance_out FROM ft_balance_f
