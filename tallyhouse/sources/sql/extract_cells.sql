-- One row per data line and column: the field as written and, as text again, its converted value.
-- uses: extract_columns, extract_data_lines
SELECT table_name, file_no, line_no, column_name, is_key, is_required, max_length,
       list_contains(names, column_name) AS is_named,
       nullif(nullif(nullif(fields[list_position(names, column_name)], ''), 'NA'), 'NULL') AS written,
       trim(written, ' ') AS bare,
       CASE table_name
           WHEN 'ft_posting_f' THEN regexp_extract(bare, '^(\d\d?)-(\d\d?)-(\d{4})$', ['d', 'm', 'y'])
           WHEN 'ft_balance_f' THEN regexp_extract(bare, '^(\d\d?)\.(\d\d?)\.(\d{4})$', ['d', 'm', 'y'])
           ELSE regexp_extract(bare, '^(\d{4})-(\d\d?)-(\d\d?)$', ['y', 'm', 'd'])
       END AS day_parts,
       table_name = 'md_currency_d' AND column_name = 'currency_code' AS is_code,
       CASE
           WHEN is_code THEN TRY_CAST(regexp_extract(bare, '^(-?\d+)(\.\d+)?$', 1) AS HUGEINT)::VARCHAR
           WHEN data_type = 'VARCHAR' THEN written
           WHEN data_type = 'DATE'
               THEN TRY_CAST(nullif(day_parts['y'], '0000') || '-' || day_parts['m'] || '-' || day_parts['d'] AS DATE)::VARCHAR
           WHEN data_type LIKE 'TIMESTAMP%' AND regexp_full_match(bare, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
               THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S')::VARCHAR || '+00'
           WHEN data_type = 'BIGINT' AND regexp_full_match(bare, '-?\d+') THEN TRY_CAST(bare AS BIGINT)::VARCHAR
           WHEN data_type = 'INTEGER' AND regexp_full_match(bare, '-?\d+') THEN TRY_CAST(bare AS INTEGER)::VARCHAR
           WHEN NOT regexp_full_match(bare, '-?\d+(\.\d+)?') THEN NULL
           WHEN data_type = 'DECIMAL(23,8)' THEN TRY_CAST(bare AS DECIMAL(23, 8))::VARCHAR
           WHEN data_type = 'DECIMAL(14,8)' THEN TRY_CAST(bare AS DECIMAL(14, 8))::VARCHAR
       END AS converted
FROM extract_data_lines JOIN extract_columns USING (table_name)
WHERE line_no <> 1 AND NOT has_surplus
