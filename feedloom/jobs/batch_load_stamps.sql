-- The batch load time 2023-05-24 10:00:00 on every parsed line.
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
parsed AS (
    SELECT file_name, line_no,
           substring(line, 1, 8) AS CVE_PATRON, substring(line, 9, 2) AS CVE_MODALIDAD,
           substring(line, 11, 6) AS PERIODO, substring(line, 17, 9) AS CREDITO,
           substring(line, 26, 10) AS FEC_MOVTO, substring(line, 36, 2) AS TIPO_REGISTRO,
           substring(line, 38, 10) AS FEC_CAPTURA, substring(line, 48, 2) AS CVE_DELEGACION,
           substring(line, 50, 2) AS CVE_SUBDELEGACION, substring(line, 52, 2) AS CVE_DELEG_USUARIO,
           substring(line, 54, 2) AS CVE_SUBDEL_USUARIO, substring(line, 56, 8) AS USUARIO,
           substring(line, 64, 8) AS HORA_CAPTURA
    FROM detail_lines
)
SELECT file_name, line_no,
       '2023-05-24 10:00:00.000000' AS FEC_CARGA,
       '2023-05-24 10:00:00.000000' AS fecha_carga,
       '2023-05-24 10:00:00.000000' AS fecha_proceso
FROM parsed
