-- uses: legs
WITH totals AS (
    SELECT oper_date AS on_date, account_rk, side, currency_rk, sum(amount)::DECIMAL(23, 8) AS amount
    FROM legs JOIN ft_balance_f USING (account_rk)
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
    GROUP BY ALL
)
SELECT on_date, account_rk,
       coalesce(c.amount, 0) AS credit_amount,
       (credit_amount * coalesce(reduced_cource, 1.0))::DECIMAL(23, 8) AS credit_amount_rub,
       coalesce(d.amount, 0) AS debet_amount,
       (debet_amount * coalesce(reduced_cource, 1.0))::DECIMAL(23, 8) AS debet_amount_rub
FROM (FROM totals WHERE side = 'credit') c
FULL JOIN (FROM totals WHERE side = 'debit') d USING (on_date, account_rk)
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = coalesce(c.currency_rk, d.currency_rk) AND data_actual_date = on_date
