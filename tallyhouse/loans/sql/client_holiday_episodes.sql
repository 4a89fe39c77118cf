-- uses: holiday_spans
WITH
owned AS (SELECT DISTINCT client_rk, h.* FROM holiday_spans h JOIN deal_info USING (deal_rk) WHERE client_rk IS NOT NULL),
openings AS (
    SELECT DISTINCT client_rk, start_date AS first_date FROM owned o
    WHERE NOT EXISTS (FROM owned e WHERE e.client_rk = o.client_rk AND o.start_date - 1 BETWEEN e.start_date AND e.end_date)
)
SELECT o.client_rk, first_date, max(end_date) AS last_date, (max(end_date) - first_date + 1)::INT AS days,
       count(*) AS holidays, count(DISTINCT deal_rk) AS deals
FROM owned o ASOF JOIN openings e ON e.client_rk = o.client_rk AND o.start_date >= e.first_date
GROUP BY o.client_rk, first_date
