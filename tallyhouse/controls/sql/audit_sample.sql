-- uses: valued_postings
SELECT *, (floor(cumulative_rub)::HUGEINT // 1000000 - floor(cumulative_rub - amount_rub)::HUGEINT // 1000000)::BIGINT AS hits
FROM (
    SELECT sum(debet_rub) OVER (
               ORDER BY oper_date, debet_account_rk, credit_account_rk, debet_amount ROWS UNBOUNDED PRECEDING
           ) AS cumulative_rub,
           oper_date, debet_account_rk, credit_account_rk, debet_amount, debet_rub AS amount_rub
    FROM valued_postings WHERE debet_rub > 0
)
WHERE hits > 0
