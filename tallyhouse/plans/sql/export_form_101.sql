-- uses: form_101
WITH fields AS (SELECT [*COLUMNS(*)] AS texts FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM form_101))
SELECT array_to_string([if(regexp_matches(text, '[;"\r\n]'), '"' || replace(text, '"', '""') || '"', text) FOR text IN texts], ';')
           AS line_text,
       false AS is_header
FROM fields
UNION ALL
SELECT DISTINCT concat_ws(';', *COLUMNS(*)), true FROM (SELECT alias(COLUMNS(*)) FROM form_101)
