-- Schema, row count and column count of the landing line table.
WITH n AS (SELECT count(*) AS row_count FROM landing_lines)
SELECT column_name, data_type, position, row_count, 3 AS column_count
FROM (VALUES ('file_path', 'string', 1), ('line_no', 'bigint', 2), ('line', 'string', 3)) AS t(column_name, data_type, position), n
