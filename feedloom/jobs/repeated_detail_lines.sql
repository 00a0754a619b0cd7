-- Non-blank lines repeated exactly within a detail file.
WITH listed AS (
    SELECT file_path, file_name FROM landing_files
    WHERE folder = '/data/landing/movtos/'
      AND (suffix(file_name, '.txt') OR suffix(file_name, '.TXT'))
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
      AND split_part(file_name, '_', 1) = 'EACEMEX'
)
SELECT f.file_name, l.line, count(*) AS copies, min(l.line_no) AS first_line_no, max(l.line_no) AS last_line_no
FROM landing_lines l JOIN listed f ON l.file_path = f.file_path
WHERE trim(l.line, ' ') <> ''
GROUP BY f.file_name, l.line
HAVING count(*) > 1
