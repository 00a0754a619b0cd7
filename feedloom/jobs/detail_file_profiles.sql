-- Lines, blank lines, records, distinct keys and length profile of every detail file.
WITH listed AS (
    SELECT file_path, file_name, size_bytes, modified_at,
           CASE WHEN split_part(file_name, '_', 1) = 'EACEMEX' THEN 'detail' ELSE 'control' END AS kind
    FROM landing_files
    WHERE folder = '/data/landing/movtos/'
      AND (suffix(file_name, '.txt') OR suffix(file_name, '.TXT'))
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
),
file_lines AS (
    SELECT f.file_name, l.line, trim(l.line, ' ') <> '' AS is_record
    FROM landing_lines l JOIN listed f ON l.file_path = f.file_path
    WHERE f.kind = 'detail'
)
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE NOT is_record) AS blank_lines,
       count(*) FILTER (WHERE is_record) AS records,
       count(DISTINCT substring(line, 1, 51)) FILTER (WHERE is_record) AS distinct_keys,
       count(*) FILTER (WHERE is_record AND length(line) < 71) AS short_lines,
       count(*) FILTER (WHERE is_record AND length(line) > 71) AS long_lines,
       max(length(line)) AS max_length
FROM file_lines GROUP BY file_name
