-- Cut-off year and month of every detail file, from the second '_' token of its name.
WITH listed AS (
    SELECT file_path, file_name, size_bytes, modified_at,
           CASE WHEN split_part(file_name, '_', 1) = 'EACEMEX' THEN 'detail' ELSE 'control' END AS kind
    FROM landing_files
    WHERE folder = '/data/landing/movtos/'
      AND (suffix(file_name, '.txt') OR suffix(file_name, '.TXT'))
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
)
SELECT file_name,
       substring(split_part(file_name, '_', 2), 1, 4) AS ANIO_CORTE,
       substring(split_part(file_name, '_', 2), 5, 2) AS MES_CORTE
FROM listed WHERE kind = 'detail'
