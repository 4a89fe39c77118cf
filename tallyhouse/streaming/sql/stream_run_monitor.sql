-- uses: last_log_rows
SELECT table_name, start_time,
       CASE WHEN status = 'FAILED' THEN 'failed' WHEN status = 'STARTED' THEN 'unfinished'
            WHEN status = 'COMPLETED' AND duration_us > 120000000 THEN 'slow' END AS alert,
       log_id AS last_log_id, message, duration_us
FROM last_log_rows WHERE alert IS NOT NULL
