SELECT * FROM ft_balance_f WHERE on_date = DATE '2017-12-31'
