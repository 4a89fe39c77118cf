WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY debet_account_rk, credit_account_rk, debet_amount, credit_amount ORDER BY oper_date
    ) AS match_no
    FROM ft_posting_f
)
SELECT d.debet_account_rk AS low_account_rk, d.credit_account_rk AS high_account_rk, d.debet_amount AS low_amount,
       d.credit_amount AS high_amount, d.match_no, d.oper_date AS low_debit_date, c.oper_date AS low_credit_date,
       abs(d.oper_date - c.oper_date)::INT AS days_apart
FROM numbered d JOIN numbered c
  ON c.credit_account_rk = d.debet_account_rk AND c.debet_account_rk = d.credit_account_rk
 AND c.credit_amount = d.debet_amount AND c.debet_amount = d.credit_amount AND c.match_no = d.match_no
WHERE d.debet_account_rk < d.credit_account_rk
