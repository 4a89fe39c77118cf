-- The days of the reporting calendar and all other days with postings.
SELECT unnest(generate_series(DATE '2017-12-31', DATE '2018-02-28', INTERVAL 1 DAY))::DATE AS on_date
UNION
SELECT oper_date FROM ft_posting_f
