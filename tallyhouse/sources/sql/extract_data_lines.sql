-- The lines of files with a sound header, the header itself included.
-- uses: extract_columns, extract_records
WITH
formats AS (SELECT table_name, if(is_core, ';', ',') AS separator, list(column_name) AS known FROM extract_columns GROUP BY ALL),
headers AS (
    SELECT table_name, file_no, separator, [lower(trim(name, ' ')) FOR name IN fields] AS names
    FROM extract_records JOIN formats USING (table_name, separator)
    WHERE line_no = 1 AND list_has_all(known, names) AND list_unique(names) = len(names)
)
SELECT *, len(fields) > len(names) AS has_surplus FROM extract_records JOIN headers USING (table_name, file_no, separator)
