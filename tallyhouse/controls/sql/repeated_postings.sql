SELECT * EXCLUDE (received_at), count(*) AS copies, count(DISTINCT received_at) AS arrivals,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1
