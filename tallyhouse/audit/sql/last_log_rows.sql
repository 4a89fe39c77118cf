-- Each run's last log row, with its status in uniform words.
SELECT table_name, start_time, end_time,
       coalesce(MAP {
           'in progress': 'STARTED', 'started': 'STARTED', 'success': 'COMPLETED', 'completed': 'COMPLETED',
           'failed': 'FAILED', 'no data': 'NO_DATA', 'no_data': 'NO_DATA'
       }[lower(trim(status, ' '))], 'UNKNOWN') AS status,
       message, epoch_us(end_time) - epoch_us(start_time) AS duration_us, count(*) OVER run AS events, log_id
FROM load_process_log
WHERE table_name IS NOT NULL AND start_time IS NOT NULL
WINDOW run AS (PARTITION BY table_name, start_time)
QUALIFY log_id = max(log_id) OVER run
