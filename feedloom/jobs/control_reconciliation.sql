-- Declared counts of RESUMEN_ control files against their paired detail files' records.
WITH listed AS (
    SELECT file_path, file_name, size_bytes, modified_at,
           CASE WHEN split_part(file_name, '_', 1) = 'EACEMEX' THEN 'detail' ELSE 'control' END AS kind
    FROM landing_files
    WHERE folder = '/data/landing/movtos/'
      AND (suffix(file_name, '.txt') OR suffix(file_name, '.TXT'))
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
),
stems AS (
    SELECT file_path, file_name, kind,
           CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) ELSE file_name END AS base
    FROM listed
),
control AS (
    SELECT file_name, CASE WHEN starts_with(base, 'RESUMEN') THEN substring(base, 8) ELSE base END AS stem
    FROM stems WHERE kind = 'control' AND starts_with(file_name, 'RESUMEN_')
),
detail AS (
    SELECT file_path, file_name, CASE WHEN starts_with(base, 'EACEMEX') THEN substring(base, 8) ELSE base END AS stem
    FROM stems WHERE kind = 'detail'
),
pair AS (
    SELECT stem, min(file_name) AS detail_file FROM detail GROUP BY stem
),
counted AS (
    SELECT p.stem, p.detail_file,
           (SELECT count(*) FROM landing_lines l JOIN detail d ON l.file_path = d.file_path
            WHERE d.file_name = p.detail_file AND trim(l.line, ' ') <> '') AS loaded_lines
    FROM pair p
),
declared AS (
    SELECT f.file_name, coalesce(trim(replace(l.line, 'REG. ESC EN ARCH   :', ''), ' '), '') AS declared_rows
    FROM listed f LEFT JOIN landing_lines l ON l.file_path = f.file_path AND l.line_no = 4
),
joined AS (
    SELECT c.file_name, d.declared_rows,
           CASE WHEN regexp_full_match(replace(d.declared_rows, ',', ''), '[0-9]+')
                THEN TRY_CAST(replace(d.declared_rows, ',', '') AS BIGINT) END AS declared_count,
           k.detail_file, k.loaded_lines
    FROM control c JOIN declared d ON d.file_name = c.file_name
    LEFT JOIN counted k ON k.stem = c.stem
)
SELECT file_name, declared_rows, declared_count, detail_file, loaded_lines,
       CASE WHEN detail_file IS NULL THEN 'no_detail'
            WHEN declared_count IS NULL THEN 'no_count'
            WHEN declared_count = loaded_lines THEN 'match'
            ELSE 'mismatch' END AS status
FROM joined
