-- uses: kept_snapshot_lines, unparsed_lines
SELECT file_no, line_no, fault, cell['on_date']::DATE AS on_date, cell['account_rk']::BIGINT AS account_rk,
       cell['currency_rk']::BIGINT AS currency_rk, cell['balance_out']::DECIMAL(23, 8) AS balance_out
FROM (FROM kept_snapshot_lines UNION ALL BY NAME FROM unparsed_lines) WHERE table_name = 'ft_balance_f'
