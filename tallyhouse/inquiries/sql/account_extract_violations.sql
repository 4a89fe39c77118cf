-- uses: extract_columns, extract_cells, written_lines
WITH cells AS (
    SELECT column_name, c.max_length, line_no, converted
    FROM extract_columns c LEFT JOIN extract_cells USING (table_name, column_name) WHERE table_name = 'md_account_d'
)
SELECT 'null_required' AS rule, column_name AS column_names, count(line_no) - count(converted) AS violations
FROM cells GROUP BY ALL
UNION ALL
SELECT 'too_long', column_name, count(*) FILTER (length(converted) > max_length) FROM cells WHERE max_length > 0 GROUP BY ALL
UNION ALL
SELECT 'key_clash', 'data_actual_date, account_rk', count(*)
FROM (
    FROM written_lines WHERE table_name = 'md_account_d'
    QUALIFY count(*) OVER (PARTITION BY cell['data_actual_date'], cell['account_rk']) > 1
)
