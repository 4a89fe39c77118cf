-- uses: run_status
WITH
mart_runs AS (
    SELECT split_part(table_name, '.', 1) AS site, lower(regexp_extract(table_name, '(?s)\.(.*)', 1)) AS mart, start_time,
           if(status = 'COMPLETED', TRY_CAST(regexp_extract(message, '\d{4}-\d\d-\d\d') AS DATE), NULL) AS business_date
    FROM run_status WHERE mart IN ('dm_account_turnover_f', 'dm_account_balance_f')
),
days AS (
    SELECT site, business_date, max(start_time) FILTER (mart = 'dm_account_turnover_f') AS turnover_at,
           max(start_time) FILTER (mart = 'dm_account_balance_f') AS balance_at
    FROM (SELECT DISTINCT site, DATE '2018-01-01' + unnest(range(31))::INT AS business_date FROM mart_runs)
    LEFT JOIN mart_runs USING (site, business_date)
    GROUP BY ALL
),
faults AS (
    SELECT *, CASE WHEN turnover_at IS NULL THEN 'turnover_missing'
                   WHEN balance_at IS NULL THEN 'balance_missing'
                   WHEN balance_at < turnover_at OR balance_at < lag(balance_at) OVER (PARTITION BY site ORDER BY business_date)
                       THEN 'balance_stale' END AS fault
    FROM days
)
SELECT site, business_date, coalesce(fault, 'follows_earlier') AS reason
FROM faults QUALIFY count(fault) OVER (PARTITION BY site ORDER BY business_date) > 0
