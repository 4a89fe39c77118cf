-- uses: written_lines, unparsed_lines
SELECT file_no, line_no, fault, written['received_at'] AS received_at, cell['received_at']::TIMESTAMPTZ AS converted
FROM (FROM written_lines UNION ALL BY NAME FROM unparsed_lines) WHERE table_name = 'ft_posting_f'
