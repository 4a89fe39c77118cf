-- uses: written_lines, unparsed_lines
SELECT file_no, line_no, fault, written['debet_amount'] AS debet_amount, cell['debet_amount']::DECIMAL(23, 8) AS converted
FROM (FROM written_lines UNION ALL BY NAME FROM unparsed_lines) WHERE table_name = 'ft_posting_f'
