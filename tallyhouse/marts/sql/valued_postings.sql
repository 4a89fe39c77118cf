-- Postings with each leg's account number and ruble value as of the posting's day.
-- uses: account_days, rate_days
SELECT p.*, d.account_number AS debet_number, c.account_number AS credit_number,
       (debet_amount * coalesce(dr.rate, 1.0))::DECIMAL(38, 8) AS debet_rub,
       (credit_amount * coalesce(cr.rate, 1.0))::DECIMAL(38, 8) AS credit_rub
FROM ft_posting_f p
LEFT JOIN account_days d ON d.account_rk = debet_account_rk AND d.on_date = oper_date
LEFT JOIN account_days c ON c.account_rk = credit_account_rk AND c.on_date = oper_date
LEFT JOIN rate_days dr ON dr.currency_rk = d.currency_rk AND dr.on_date = oper_date
LEFT JOIN rate_days cr ON cr.currency_rk = c.currency_rk AND cr.on_date = oper_date
