-- uses: turnover_days
SELECT on_date, account_rk,
       sum(if(age < 7, debet_amount_rub, 0)) AS debet_7d_rub, sum(if(age < 7, credit_amount_rub, 0)) AS credit_7d_rub,
       count(*) FILTER (age < 7)::INT AS active_days_7d,
       sum(if(age BETWEEN 7 AND 13, debet_amount_rub, 0)) AS debet_prior_7d_rub,
       sum(if(age BETWEEN 7 AND 13, credit_amount_rub, 0)) AS credit_prior_7d_rub,
       min(age) FILTER (age > 0)::INT AS days_since_previous
FROM (
    SELECT t.on_date, account_rk, t.on_date - other.on_date AS age, other.debet_amount_rub, other.credit_amount_rub
    FROM turnover_days t JOIN turnover_days other USING (account_rk) WHERE other.on_date <= t.on_date
)
GROUP BY on_date, account_rk
