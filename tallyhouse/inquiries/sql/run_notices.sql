-- uses: run_status
SELECT table_name, start_time, table_name || ' is ' || status || ' after ' || events || ' events' AS notice FROM run_status
