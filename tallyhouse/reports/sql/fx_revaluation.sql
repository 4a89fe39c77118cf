-- uses: balance_days, account_days, rate_days
SELECT v.on_date, v.account_rk, v.currency_rk, b.balance_out AS carried_balance,
       coalesce(o.rate, 1.0)::DECIMAL(14, 8) AS old_rate, coalesce(n.rate, 1.0)::DECIMAL(14, 8) AS new_rate,
       (b.balance_out * (new_rate - old_rate))::DECIMAL(23, 8) AS revaluation_rub,
       o.rate IS NULL OR n.rate IS NULL AS rate_missing
FROM account_days v
JOIN balance_days b ON b.account_rk = v.account_rk AND b.on_date = v.on_date - 1
LEFT JOIN rate_days o ON o.currency_rk = v.currency_rk AND o.on_date = b.on_date
LEFT JOIN rate_days n ON n.currency_rk = v.currency_rk AND n.on_date = v.on_date
WHERE v.on_date <= DATE '2018-01-31' AND b.balance_out <> 0 AND old_rate <> new_rate
