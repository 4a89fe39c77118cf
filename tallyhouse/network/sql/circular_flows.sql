WITH links AS (
    SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee, count(*) AS postings
    FROM ft_posting_f WHERE debet_amount > 0 AND debet_account_rk <> credit_account_rk GROUP BY ALL
)
SELECT a.oper_date, a.payer AS first_account_rk, b.payer AS second_account_rk, c.payer AS third_account_rk,
       a.postings AS first_postings, b.postings AS second_postings, c.postings AS third_postings
FROM links a
JOIN links b ON b.oper_date = a.oper_date AND b.payer = a.payee
JOIN links c ON c.oper_date = a.oper_date AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
