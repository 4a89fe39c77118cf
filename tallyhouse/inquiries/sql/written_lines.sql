-- Every data line without surplus fields, with its fields as written and as converted.
-- uses: extract_cells
SELECT table_name, file_no, line_no, map_from_entries(list((column_name, written))) AS written,
       map_from_entries(list((column_name, converted))) AS cell
FROM extract_cells GROUP BY table_name, file_no, line_no
