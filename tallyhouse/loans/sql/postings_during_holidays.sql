-- uses: holiday_spans, legs
SELECT w.*, count(*) FILTER (side = 'debit') AS debit_legs, count(*) FILTER (side = 'credit') AS credit_legs,
       coalesce(sum(amount) FILTER (side = 'debit'), 0) AS debet_amount,
       coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_amount, max(oper_date) AS last_oper_date
FROM (
    SELECT DISTINCT deal_rk, account_rk, start_date, end_date
    FROM holiday_spans JOIN deal_info USING (deal_rk) WHERE account_rk IS NOT NULL
) w
LEFT JOIN legs l ON l.account_rk = w.account_rk AND oper_date BETWEEN start_date AND end_date
GROUP BY ALL
