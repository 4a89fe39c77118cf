SELECT * FROM md_account_d WHERE starts_with(account_number, '30233')
