-- uses: merged_rows
SELECT cell['on_date']::DATE AS on_date, cell['account_rk']::BIGINT AS account_rk,
       cell['currency_rk']::BIGINT AS currency_rk, cell['balance_out']::DECIMAL(23, 8) AS balance_out
FROM merged_rows WHERE table_name = 'ft_balance_f'
