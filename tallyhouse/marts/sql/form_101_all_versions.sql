-- uses: report_lines
SELECT * EXCLUDE (every_version) FROM report_lines WHERE every_version AND to_date = DATE '2018-01-31'
