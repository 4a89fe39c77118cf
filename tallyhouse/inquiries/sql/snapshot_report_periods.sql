SELECT on_date + 1 AS report_date, date_trunc('month', on_date + 1 - INTERVAL 1 MONTH)::DATE AS from_date,
       on_date AS to_date, count(*) AS accounts
FROM ft_balance_f GROUP BY on_date
