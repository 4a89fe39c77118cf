-- Every finding in the extracts.
-- uses: extract_columns, extract_data_lines, extract_rows
SELECT DISTINCT table_name, file_no, 1::BIGINT AS line_no, 'header' AS reason
FROM extract_lines SEMI JOIN extract_columns USING (table_name) ANTI JOIN extract_data_lines USING (table_name, file_no)
UNION ALL
SELECT table_name, file_no, line_no, 'surplus_fields' FROM extract_data_lines WHERE has_surplus
UNION ALL
SELECT table_name, file_no, line_no, reason FROM extract_rows WHERE reason IS NOT NULL
