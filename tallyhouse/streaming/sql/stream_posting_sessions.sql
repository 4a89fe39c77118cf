WITH gaps AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY debet_account_rk ORDER BY received_at) AS gap
    FROM ft_posting_f WHERE received_at IS NOT NULL
)
SELECT debet_account_rk, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS postings,
       count(DISTINCT credit_account_rk) AS payees, coalesce(sum(debet_amount), 0) AS debet_amount
FROM (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY debet_account_rk ORDER BY received_at) AS burst FROM gaps)
GROUP BY debet_account_rk, burst HAVING count(*) >= 3
