-- Detail files whose whole content equals an earlier delivered file's.
WITH listed AS (
    SELECT file_path, file_name, size_bytes, modified_at,
           CASE WHEN split_part(file_name, '_', 1) = 'EACEMEX' THEN 'detail' ELSE 'control' END AS kind
    FROM landing_files
    WHERE folder = '/data/landing/movtos/'
      AND (suffix(file_name, '.txt') OR suffix(file_name, '.TXT'))
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
),
contents AS (
    SELECT f.file_name, f.modified_at, count(*) AS lines,
           md5(string_agg(CAST(l.line_no AS VARCHAR) || ':' || l.line, chr(10) ORDER BY l.line_no)) AS digest
    FROM landing_lines l JOIN listed f ON l.file_path = f.file_path
    WHERE f.kind = 'detail'
    GROUP BY f.file_name, f.modified_at
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY lines, digest ORDER BY modified_at, file_name) AS rn,
           first_value(file_name) OVER (PARTITION BY lines, digest ORDER BY modified_at, file_name) AS original_file
    FROM contents
)
SELECT file_name, original_file, lines FROM ranked WHERE rn > 1
