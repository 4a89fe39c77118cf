-- uses: staged_postings
SELECT * FROM ft_posting_f WHERE oper_date <> DATE '2018-01-31'
UNION ALL
SELECT * FROM staged_postings WHERE oper_date = DATE '2018-01-31'
