-- uses: run_status
WITH
runs AS (
    SELECT *, lower(regexp_replace(table_name, '^[^.]*\.', '')) AS target, timezone('UTC', start_time)::DATE AS run_date
    FROM run_status
),
crowds AS (
    SELECT target, run_date, count(*) AS under_way
    FROM runs r JOIN runs other USING (target, run_date)
    WHERE other.start_time <= r.start_time AND r.start_time < other.end_time
    GROUP BY target, run_date, r.table_name, r.start_time
),
days AS (
    SELECT target, run_date, count(*) AS runs, count(*) FILTER (status = 'COMPLETED') AS completed,
           count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'STARTED') AS unfinished,
           list(duration_us ORDER BY duration_us) FILTER (duration_us > 0) AS durations
    FROM runs GROUP BY target, run_date
)
SELECT days.* EXCLUDE (durations), durations[ceil(0.5 * len(durations))::BIGINT] AS median_us,
       durations[ceil(0.95 * len(durations))::BIGINT] AS p95_us, coalesce(peak, 0) AS peak_concurrent
FROM days LEFT JOIN (SELECT target, run_date, max(under_way) AS peak FROM crowds GROUP BY ALL) USING (target, run_date)
