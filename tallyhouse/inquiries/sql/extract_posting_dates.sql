-- uses: written_lines, unparsed_lines
SELECT file_no, line_no, fault, written['oper_date'] AS oper_date, cell['oper_date']::DATE AS converted
FROM (FROM written_lines UNION ALL BY NAME FROM unparsed_lines) WHERE table_name = 'ft_posting_f'
