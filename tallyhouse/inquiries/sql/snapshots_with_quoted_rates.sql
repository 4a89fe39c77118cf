SELECT b.*, reduced_cource AS rate
FROM ft_balance_f b LEFT JOIN md_exchange_rate_d r ON r.currency_rk = b.currency_rk AND data_actual_date = on_date
