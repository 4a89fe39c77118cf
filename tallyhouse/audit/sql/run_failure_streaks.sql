-- uses: run_status
WITH streaks AS (
    SELECT table_name, min(start_time) AS first_failed_at, max(start_time) AS last_failed_at, count(*) AS failures
    FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY start_time)
                  - row_number() OVER (PARTITION BY table_name, status ORDER BY start_time) AS streak
        FROM run_status
    )
    WHERE status = 'FAILED' GROUP BY table_name, streak
)
SELECT s.*, failures >= 3 AS retries_exhausted, r.start_time AS recovered_at,
       epoch_us(r.start_time) - epoch_us(first_failed_at) AS outage_us
FROM streaks s
ASOF LEFT JOIN (FROM run_status WHERE status = 'COMPLETED') r ON r.table_name = s.table_name AND last_failed_at < r.start_time
