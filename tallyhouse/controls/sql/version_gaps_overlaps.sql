WITH
stored(table_name, entity_rk, start_date, last_day) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
    UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date - 1 FROM md_exchange_rate_d
    UNION ALL SELECT 'deal_info', deal_rk, effective_from_date, effective_to_date FROM deal_info
    UNION ALL SELECT 'product_info', product_rk, effective_from_date, effective_to_date FROM product_info
),
versions AS (
    SELECT table_name, entity_rk, start_date, count(*) AS copies, max(coalesce(last_day, DATE '9999-12-31')) AS last_day
    FROM stored WHERE entity_rk IS NOT NULL AND start_date IS NOT NULL GROUP BY table_name, entity_rk, start_date
),
compared AS (
    SELECT table_name, entity_rk, v.start_date, (v.start_date - max(earlier.last_day) - 1)::INT AS free_days
    FROM versions v JOIN versions earlier USING (table_name, entity_rk)
    WHERE earlier.start_date < v.start_date AND earlier.start_date <= earlier.last_day AND v.start_date <= v.last_day
    GROUP BY table_name, entity_rk, v.start_date
)
SELECT table_name, entity_rk, start_date, 'gap' AS finding, free_days AS gap_days FROM compared WHERE free_days > 0
UNION ALL SELECT table_name, entity_rk, start_date, 'overlap', NULL FROM compared WHERE free_days < 0
UNION ALL SELECT table_name, entity_rk, start_date, 'repeated', NULL FROM versions WHERE copies > 1
UNION ALL SELECT table_name, entity_rk, start_date, 'empty', NULL FROM versions WHERE last_day < start_date
