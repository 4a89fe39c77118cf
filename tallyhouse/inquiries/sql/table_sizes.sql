SELECT 'ft_posting_f' AS table_name, count(*) AS row_count FROM ft_posting_f
UNION ALL SELECT 'ft_balance_f', count(*) FROM ft_balance_f
UNION ALL SELECT 'md_account_d', count(*) FROM md_account_d
UNION ALL SELECT 'md_exchange_rate_d', count(*) FROM md_exchange_rate_d
UNION ALL SELECT 'md_ledger_account_s', count(*) FROM md_ledger_account_s
UNION ALL SELECT 'deal_info', count(*) FROM deal_info
UNION ALL SELECT 'loan_holiday', count(*) FROM loan_holiday
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'dict_currency', count(*) FROM dict_currency
