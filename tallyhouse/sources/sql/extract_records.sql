-- Every non-blank line split into unquoted fields, once for each of the two separators.
SELECT table_name, file_no, line_no, line_text, separator,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || separator, '("(?:[^"]|"")*"|[^' || separator || ']*)' || separator, 1)
       ] AS fields
FROM extract_lines, (VALUES (';'), (',')) separators(separator)
WHERE regexp_matches(line_text, '\S')
