SELECT data_actual_date, account_rk, data_actual_date - 1 AS eve, data_actual_end_date + 1 AS expiry FROM md_account_d
