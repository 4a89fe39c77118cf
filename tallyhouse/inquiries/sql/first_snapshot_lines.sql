-- uses: kept_snapshot_lines
SELECT file_no, line_no, written['on_date'] AS on_date, written['account_rk'] AS account_rk,
       written['currency_rk'] AS currency_rk, written['balance_out'] AS balance_out
FROM kept_snapshot_lines
