-- uses: valued_postings
SELECT date_trunc('month', oper_date)::DATE AS month_start, left(debet_number, 5) AS debet_ledger,
       left(credit_number, 5) AS credit_ledger, count(*) AS postings,
       count(DISTINCT (debet_account_rk, credit_account_rk)) AS account_pairs, coalesce(sum(debet_rub), 0) AS amount_rub
FROM valued_postings GROUP BY ALL
