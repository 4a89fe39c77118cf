-- uses: turnover_days, rate_days
SELECT on_date, account_rk, credit_amount, credit_rub AS credit_amount_rub, debet_amount, debet_rub AS debet_amount_rub,
       day_rate AS rate, (credit_rub - t.credit_amount_rub)::DECIMAL(23, 8) AS credit_gap_rub,
       (debet_rub - t.debet_amount_rub)::DECIMAL(23, 8) AS debet_gap_rub
FROM (
    SELECT *, coalesce(rate, 1.0)::DECIMAL(14, 8) AS day_rate,
           (credit_amount * day_rate)::DECIMAL(23, 8) AS credit_rub, (debet_amount * day_rate)::DECIMAL(23, 8) AS debet_rub
    FROM turnover_days LEFT JOIN rate_days USING (on_date, currency_rk)
) t
