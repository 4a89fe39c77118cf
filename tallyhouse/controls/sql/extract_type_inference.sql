-- uses: extract_records
WITH
header_fields AS (
    SELECT table_name, file_no, separator, generate_subscripts(fields, 1)::INT AS column_no,
           lower(trim(unnest(fields), ' ')) AS column_name
    FROM extract_records WHERE line_no = 1 AND separator = if(contains(line_text, ';'), ';', ',')
),
cells AS (
    SELECT table_name, file_no, column_no, column_name,
           nullif(nullif(nullif(fields[column_no], ''), 'NA'), 'NULL') AS field, trim(field, ' ') AS bare,
           CASE WHEN line_no IS NULL THEN NULL
                WHEN field IS NULL THEN 'null'
                WHEN regexp_full_match(bare, '-?\d+') AND TRY_CAST(bare AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN regexp_full_match(bare, '-?\d+(\.\d+)?') THEN 'decimal'
                ELSE 'text' END AS kind
    FROM header_fields LEFT JOIN (FROM extract_records WHERE line_no <> 1) USING (table_name, file_no, separator)
)
SELECT table_name, file_no, column_no, column_name, count(*) FILTER (kind = 'null') AS null_fields,
       count(*) FILTER (kind = 'integer') AS integer_fields, count(*) FILTER (kind = 'decimal') AS decimal_fields,
       count(*) FILTER (kind = 'text') AS text_fields,
       CASE WHEN text_fields > 0 OR count(field) = 0 THEN 'string' WHEN decimal_fields > 0 THEN 'double' ELSE 'bigint' END
           AS inferred_type,
       max(length(field))::INT AS max_length
FROM cells GROUP BY table_name, file_no, column_no, column_name
