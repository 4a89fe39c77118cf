-- The data lines whose fields cannot be told apart, and why.
-- uses: extract_data_lines
SELECT table_name, file_no, line_no, if(has_surplus, 'surplus_fields', 'header') AS fault
FROM extract_lines LEFT JOIN extract_data_lines USING (table_name, file_no, line_no)
WHERE line_no <> 1 AND regexp_matches(extract_lines.line_text, '\S') AND has_surplus IS NOT false
