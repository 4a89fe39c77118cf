SELECT * REPLACE (balance_out::DECIMAL(18, 2) AS balance_out) FROM ft_balance_f
