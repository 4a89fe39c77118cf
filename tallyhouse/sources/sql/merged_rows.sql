-- Each key's values after the accepted files have been laid over the stored row in order.
-- uses: row_sources
SELECT table_name, list_reduce(list(cell ORDER BY file_no NULLS FIRST), lambda old, new: map_concat(old, new)) AS cell
FROM row_sources GROUP BY table_name, row_key
