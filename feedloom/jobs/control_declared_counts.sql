-- Declared record count of every control file: line 4 less its label, outer spaces removed.
WITH listed AS (
    SELECT file_path, file_name, size_bytes, modified_at,
           CASE WHEN split_part(file_name, '_', 1) = 'EACEMEX' THEN 'detail' ELSE 'control' END AS kind
    FROM landing_files
    WHERE folder = '/data/landing/movtos/'
      AND (suffix(file_name, '.txt') OR suffix(file_name, '.TXT'))
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
)
SELECT f.file_name, coalesce(trim(replace(l.line, 'REG. ESC EN ARCH   :', ''), ' '), '') AS declared_rows
FROM listed f LEFT JOIN landing_lines l ON l.file_path = f.file_path AND l.line_no = 4
WHERE f.kind = 'control'
