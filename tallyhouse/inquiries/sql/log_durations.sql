SELECT log_id, table_name, epoch_us(end_time) - epoch_us(start_time) AS duration_us FROM load_process_log
