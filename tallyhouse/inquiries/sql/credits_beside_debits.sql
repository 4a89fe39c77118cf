-- uses: legs
SELECT account_rk, coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_amount,
       coalesce(sum(amount) FILTER (side = 'debit'), 0) AS debet_amount
FROM legs GROUP BY account_rk
