-- Turnover on every day with postings.
-- uses: legs
SELECT on_date, account_rk, c.currency_rk,
       credit_amount, (credit_amount * coalesce(reduced_cource, 1.0))::DECIMAL(23, 8) AS credit_amount_rub,
       debet_amount, (debet_amount * coalesce(reduced_cource, 1.0))::DECIMAL(23, 8) AS debet_amount_rub
FROM (
    SELECT oper_date AS on_date, account_rk,
           coalesce(sum(amount) FILTER (side = 'credit'), 0)::DECIMAL(23, 8) AS credit_amount,
           coalesce(sum(amount) FILTER (side = 'debit'), 0)::DECIMAL(23, 8) AS debet_amount
    FROM legs GROUP BY ALL
)
JOIN (
    SELECT account_rk, currency_rk FROM ft_balance_f
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY on_date DESC) = 1
) c USING (account_rk)
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = c.currency_rk AND r.data_actual_date = on_date
