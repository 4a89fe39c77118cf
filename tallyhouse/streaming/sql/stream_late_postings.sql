SELECT oper_date, count(*) FILTER (delay = 0) AS on_time, count(*) FILTER (delay > 0) AS late,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay IS NULL) AS untimed,
       max(delay) FILTER (delay > 0)::INT AS max_delay_days, max(received_at) FILTER (delay > 0) AS last_late_at,
       late > 0 AS needs_recompute
FROM (SELECT *, timezone('UTC', received_at)::DATE - oper_date AS delay FROM ft_posting_f)
GROUP BY oper_date
