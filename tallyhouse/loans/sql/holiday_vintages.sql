WITH deals AS (
    SELECT date_trunc('month', min(deal_start_date))::DATE AS vintage,
           date_diff('month', vintage, min(loan_holiday_start_date)) AS months, if(months < 0, 0, months) AS holiday_age
    FROM deal_info LEFT JOIN loan_holiday USING (deal_rk)
    WHERE deal_rk IS NOT NULL GROUP BY deal_rk HAVING min(deal_start_date) <= DATE '2018-02-28'
)
SELECT vintage, age_months, count(*) AS deals, count(*) FILTER (holiday_age = age_months) AS first_holidays,
       count(*) FILTER (holiday_age <= age_months) AS holidays_so_far, holidays_so_far / count(*) AS share
FROM (SELECT *, unnest(generate_series(0, date_diff('month', vintage, DATE '2018-02-01')))::INT AS age_months FROM deals)
GROUP BY vintage, age_months
