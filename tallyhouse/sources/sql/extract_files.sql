-- Every file, and whether its load accepts it.
-- uses: extract_findings
SELECT table_name, file_no, count(*) FILTER (line_no <> 1 AND regexp_matches(line_text, '\S')) AS lines_read,
       count(rejected) = 0 AS is_accepted
FROM extract_lines
LEFT JOIN (
    SELECT DISTINCT table_name, file_no, true AS rejected FROM extract_findings WHERE reason <> 'repeated_key'
) USING (table_name, file_no)
GROUP BY table_name, file_no
