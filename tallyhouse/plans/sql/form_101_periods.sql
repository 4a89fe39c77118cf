-- uses: report_lines
SELECT * EXCLUDE (every_version) FROM report_lines WHERE NOT every_version
