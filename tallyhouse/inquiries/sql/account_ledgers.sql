SELECT data_actual_date, account_rk, account_number, left(account_number, 5) AS ledger_account FROM md_account_d
