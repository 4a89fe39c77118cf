SELECT row_number() OVER (ORDER BY data_actual_date, account_rk) AS row_no,
       row_number() OVER (PARTITION BY left(account_number, 5) ORDER BY data_actual_date, account_rk) AS ledger_row_no,
       data_actual_date, account_rk, account_number, left(account_number, 5) AS ledger_account,
       (
           SELECT arg_max(c.ledger_account_name, start_date) FROM md_ledger_account_s c
           WHERE c.ledger_account::VARCHAR = left(account_number, 5)
             AND data_actual_date BETWEEN start_date AND coalesce(end_date, data_actual_date)
       ) AS ledger_account_name
FROM md_account_d
