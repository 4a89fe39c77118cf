SELECT credit_account_rk AS account_rk, coalesce(sum(credit_amount), 0) AS credit_amount FROM ft_posting_f GROUP BY ALL
