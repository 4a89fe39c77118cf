-- uses: holiday_spans
WITH open_deals AS (
    SELECT month_end, d.*,
           EXISTS (FROM holiday_spans h WHERE h.deal_rk = d.deal_rk AND month_end BETWEEN start_date AND end_date) AS on_holiday
    FROM (SELECT last_day(unnest(generate_series(DATE '2017-01-01', DATE '2018-02-01', INTERVAL 1 MONTH))) AS month_end)
    JOIN deal_info d ON month_end BETWEEN effective_from_date AND coalesce(effective_to_date, DATE '9999-12-31')
    WHERE deal_rk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_end, deal_rk
        ORDER BY effective_from_date DESC, deal_sum DESC NULLS LAST, product_rk DESC NULLS LAST, department_rk DESC NULLS LAST
    ) = 1
)
SELECT month_end, product_rk, department_rk, count(*) AS deals, coalesce(sum(d.deal_sum), 0) AS deal_sum,
       count(*) FILTER (on_holiday) AS holiday_deals, coalesce(sum(d.deal_sum) FILTER (on_holiday), 0) AS holiday_sum
FROM open_deals d GROUP BY ALL
