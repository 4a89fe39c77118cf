WITH chosen AS (SELECT account_rk FROM md_account_d WHERE starts_with(account_number, '30233'))
SELECT * EXCLUDE (on_credit, on_debit), CASE WHEN on_credit AND on_debit THEN 'both' WHEN on_credit THEN 'credit' ELSE 'debit' END
           AS matched_leg
FROM (SELECT *, credit_account_rk IN (FROM chosen) AS on_credit, debet_account_rk IN (FROM chosen) AS on_debit FROM ft_posting_f)
WHERE on_credit OR on_debit
