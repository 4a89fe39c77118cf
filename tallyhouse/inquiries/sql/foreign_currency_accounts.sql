SELECT * FROM md_account_d WHERE currency_code NOT IN ('810', '643')
