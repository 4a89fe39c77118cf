-- uses: extract_columns, extract_findings
SELECT table_name, file_no, line_no, reason, reason <> 'repeated_key' AS rejects_file, line_text
FROM extract_findings LEFT JOIN extract_lines USING (table_name, file_no, line_no)
WHERE table_name IN (SELECT table_name FROM extract_columns WHERE is_core)
