-- Rank of each non-blank detail line within its file.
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
)
SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
FROM detail_lines
