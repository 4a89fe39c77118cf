-- The message is free text and is left out.
-- uses: extract_columns, extract_files, accepted_rows, row_sources
WITH applied AS (
    SELECT table_name, file_no, row_number() OVER (PARTITION BY table_name, row_key ORDER BY file_no NULLS FIRST) = 1 AS is_new
    FROM row_sources
    UNION ALL
    SELECT table_name, file_no, true FROM accepted_rows WHERE row_key IS NULL
)
SELECT table_name, file_no, if(is_accepted, 'COMPLETED', 'FAILED') AS status, lines_read,
       count(*) FILTER (is_new) AS rows_inserted, count(*) FILTER (NOT is_new) AS rows_updated
FROM extract_files LEFT JOIN applied USING (table_name, file_no)
WHERE table_name IN (SELECT table_name FROM extract_columns WHERE is_core)
GROUP BY ALL
