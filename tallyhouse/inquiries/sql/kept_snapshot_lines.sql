-- The first line of each balance file for every key as written.
-- uses: written_lines
SELECT * FROM written_lines WHERE table_name = 'ft_balance_f'
QUALIFY line_no = min(line_no) OVER (PARTITION BY file_no, written['on_date'], written['account_rk'])
