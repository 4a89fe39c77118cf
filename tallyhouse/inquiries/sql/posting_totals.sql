SELECT sum(credit_amount) AS credit_amount, sum(debet_amount) AS debet_amount FROM ft_posting_f
