-- uses: table_sizes
SELECT * FROM table_sizes
UNION ALL
SELECT unnest([
    'md_currency_d', 'dm_account_turnover_f', 'dm_account_balance_f', 'dm_f101_round_f', 'dm_f101_round_f_v2',
    'loan_holiday_info'
]), 0
