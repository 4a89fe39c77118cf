-- Both legs of every posting.
SELECT oper_date, received_at, 'credit' AS side, credit_account_rk AS account_rk,
       debet_account_rk AS other_account_rk, credit_amount AS amount
FROM ft_posting_f
UNION ALL
SELECT oper_date, received_at, 'debit', debet_account_rk, credit_account_rk, debet_amount
FROM ft_posting_f
