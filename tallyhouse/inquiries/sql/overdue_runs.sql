-- uses: run_status
SELECT table_name, start_time, message FROM run_status WHERE status = 'STARTED' AND start_time < now() - INTERVAL 12 HOUR
