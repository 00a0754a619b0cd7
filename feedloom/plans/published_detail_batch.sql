-- Published records of one detail batch: last version per key within each detail file
-- of the landing folder, load time 2023-05-24 10:00:00.
WITH listed AS (
    SELECT file_path, file_name
    FROM landing_files
    WHERE folder = '/data/landing/movtos/'
      AND (file_name LIKE '%.txt' OR file_name LIKE '%.TXT')
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
      AND split_part(file_name, '_', 1) = 'EACEMEX'
),
recs AS (
    SELECT f.file_name, l.line_no,
           substring(l.line, 1, 8) AS CVE_PATRON, substring(l.line, 9, 2) AS CVE_MODALIDAD,
           substring(l.line, 11, 6) AS PERIODO, substring(l.line, 17, 9) AS CREDITO,
           substring(l.line, 26, 10) AS FEC_MOVTO, substring(l.line, 36, 2) AS TIPO_REGISTRO,
           substring(l.line, 38, 10) AS FEC_CAPTURA, substring(l.line, 48, 2) AS CVE_DELEGACION,
           substring(l.line, 50, 2) AS CVE_SUBDELEGACION, substring(l.line, 52, 2) AS CVE_DELEG_USUARIO,
           substring(l.line, 54, 2) AS CVE_SUBDEL_USUARIO, substring(l.line, 56, 8) AS USUARIO,
           substring(l.line, 64, 8) AS HORA_CAPTURA,
           row_number() OVER (PARTITION BY f.file_name, substring(l.line, 1, 51) ORDER BY l.line_no DESC) AS rn
    FROM landing_lines l JOIN listed f ON l.file_path = f.file_path
    WHERE trim(l.line, ' ') <> ''
),
kept AS (
    SELECT *,
           CASE WHEN CVE_DELEGACION = '39' AND CVE_SUBDELEGACION IN ('11', '16', '54') THEN '35'
                WHEN CVE_DELEGACION = '39' AND CVE_SUBDELEGACION IN ('56', '57') THEN '36'
                WHEN CVE_DELEGACION = '40' AND CVE_SUBDELEGACION IN ('01', '06', '58') THEN '37'
                WHEN CVE_DELEGACION = '40' AND CVE_SUBDELEGACION IN ('11', '54') THEN '38'
                ELSE CVE_DELEGACION END AS DEL_ANT,
           CASE WHEN CVE_DELEGACION = '40' AND CVE_SUBDELEGACION = '58' THEN '54'
                ELSE CVE_SUBDELEGACION END AS SUB_ANT,
           split_part(file_name, '_', 2) AS cut
    FROM recs WHERE rn = 1
)
SELECT
    nullif(regexp_replace(CVE_DELEGACION, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_DELEGACION,
    nullif(regexp_replace(DEL_ANT, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_DELEGACION_ANT,
    nullif(regexp_replace(PERIODO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS PERIODO,
    nullif(regexp_replace(CVE_SUBDELEGACION, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_SUBDELEGACION,
    nullif(regexp_replace(SUB_ANT, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_SUBDELEGACION_ANT,
    nullif(regexp_replace(CVE_PATRON, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_PATRON,
    nullif(regexp_replace(CVE_MODALIDAD, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_MODALIDAD,
    nullif(regexp_replace(CREDITO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CREDITO,
    nullif(regexp_replace(FEC_MOVTO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS FEC_MOVTO,
    nullif(regexp_replace(TIPO_REGISTRO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS TIPO_REGISTRO,
    nullif(regexp_replace(FEC_CAPTURA, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS FEC_CAPTURA,
    '2023-05-24 10:00:00.000000' AS FEC_CARGA,
    nullif(regexp_replace(CVE_DELEG_USUARIO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_DELEG_USUARIO,
    nullif(regexp_replace(CVE_SUBDEL_USUARIO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_SUBDEL_USUARIO,
    nullif(regexp_replace(DEL_ANT, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_DELEG_USUARIO_ANT,
    nullif(regexp_replace(SUB_ANT, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_SUBDEL_USUARIO_ANT,
    nullif(regexp_replace(USUARIO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS USUARIO,
    nullif(regexp_replace(HORA_CAPTURA, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS HORA_CAPTURA,
    nullif(regexp_replace(substring(trim(PERIODO, ' '), 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS ANIO_PERIODO,
    nullif(regexp_replace(substring(trim(PERIODO, ' '), 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS MES_PERIODO,
    nullif(regexp_replace(substring(cut, 1, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS ANIO_CORTE,
    nullif(regexp_replace(substring(cut, 5, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS MES_CORTE,
    '2023-05-24 10:00:00.000000' AS fecha_carga,
    '2023-05-24 10:00:00.000000' AS fecha_proceso
FROM kept
