-- uses: valued_postings
SELECT oper_date, count(*) AS postings, count(*) FILTER (NOT checked) AS unchecked,
       count(*) FILTER (checked AND gap > 1) AS unbalanced,
       coalesce(sum(debet_rub) FILTER (checked), 0) AS debet_rub, coalesce(sum(credit_rub) FILTER (checked), 0) AS credit_rub,
       max(gap) FILTER (checked) AS largest_gap_rub
FROM (
    SELECT *, abs(debet_rub - credit_rub) AS gap,
           gap IS NOT NULL AND debet_number IS NOT NULL AND credit_number IS NOT NULL AS checked
    FROM valued_postings
)
GROUP BY oper_date
