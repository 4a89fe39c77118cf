-- uses: last_log_rows
SELECT * EXCLUDE (log_id) FROM last_log_rows
