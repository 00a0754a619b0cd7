-- Detail lines that break the layout, with every broken rule in a fixed order.
WITH listed AS (
    SELECT file_path, file_name, size_bytes, modified_at,
           CASE WHEN split_part(file_name, '_', 1) = 'EACEMEX' THEN 'detail' ELSE 'control' END AS kind
    FROM landing_files
    WHERE folder = '/data/landing/movtos/'
      AND (suffix(file_name, '.txt') OR suffix(file_name, '.TXT'))
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
),
detail_lines AS (
    SELECT f.file_name, l.line_no, l.line
    FROM landing_lines l JOIN listed f ON l.file_path = f.file_path
    WHERE f.kind = 'detail' AND trim(l.line, ' ') <> ''
),
checked AS (
    SELECT file_name, line_no, line, list_filter([
        CASE WHEN length(line) < 71 THEN 'short' END,
        CASE WHEN length(line) > 71 THEN 'long' END,
        CASE WHEN NOT regexp_full_match(substring(line, 11, 6), '[0-9]{4}(0[1-9]|1[0-2])') THEN 'period' END,
        CASE WHEN NOT (regexp_full_match(substring(line, 26, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(substring(line, 26, 10), '%Y-%m-%d') IS NOT NULL) THEN 'movement_date' END,
        CASE WHEN NOT (regexp_full_match(substring(line, 38, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(substring(line, 38, 10), '%Y-%m-%d') IS NOT NULL) THEN 'capture_date' END,
        CASE WHEN regexp_matches(substring(line, 1, 71), '[^\x00-\x7F]') THEN 'non_ascii' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM detail_lines
)
SELECT * FROM checked WHERE len(reasons) > 0
