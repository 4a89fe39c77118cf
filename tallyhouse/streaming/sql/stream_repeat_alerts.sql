SELECT *, lag(received_at) OVER (
    PARTITION BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount ORDER BY received_at
) AS previous_received_at
FROM ft_posting_f WHERE received_at IS NOT NULL
QUALIFY epoch_us(received_at) - epoch_us(previous_received_at) <= 600000000
