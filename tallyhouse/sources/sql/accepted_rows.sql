-- The kept lines of the accepted files.
-- uses: extract_rows, extract_files
SELECT table_name, file_no, row_key, cell
FROM extract_rows JOIN extract_files USING (table_name, file_no)
WHERE is_accepted AND reason IS NULL
