-- One row per data line without surplus fields: its named values, its key and the first thing wrong with it.
-- uses: extract_cells
WITH
lines AS (
    SELECT table_name, file_no, line_no,
           map_from_entries(list((column_name, converted)) FILTER (is_named)) AS cell,
           list(written ORDER BY column_name) FILTER (is_key) AS written_key,
           list(converted ORDER BY column_name) FILTER (is_key) AS row_key,
           CASE WHEN bool_or(is_required AND converted IS NULL) THEN 'null_required'
                WHEN bool_or(is_code AND written IS NOT NULL AND converted IS NULL) THEN 'bad_code'
                WHEN bool_or(length(converted) > max_length) THEN 'too_long' END AS fault
    FROM extract_cells GROUP BY table_name, file_no, line_no
),
marked AS (
    SELECT *, row_key IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY table_name, file_no, written_key) AS is_repeat
    FROM lines
)
SELECT table_name, file_no, line_no, cell, row_key,
       CASE WHEN is_repeat THEN 'repeated_key'
            WHEN fault IS NOT NULL THEN fault
            WHEN count(row_key) FILTER (NOT is_repeat) OVER (PARTITION BY table_name, file_no, row_key) > 1 THEN 'key_clash'
       END AS reason
FROM marked
