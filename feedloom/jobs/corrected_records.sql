-- Records whose capture fields differ from the previous delivered record of their key.
WITH listed AS (
    SELECT file_path, file_name, size_bytes, modified_at,
           CASE WHEN split_part(file_name, '_', 1) = 'EACEMEX' THEN 'detail' ELSE 'control' END AS kind
    FROM landing_files
    WHERE folder = '/data/landing/movtos/'
      AND (suffix(file_name, '.txt') OR suffix(file_name, '.TXT'))
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
),
lines AS (
    SELECT f.file_name, f.modified_at, l.line_no, l.line
    FROM landing_lines l JOIN listed f ON l.file_path = f.file_path
    WHERE f.kind = 'detail' AND trim(l.line, ' ') <> ''
),
parsed AS (
    SELECT file_name, modified_at, line_no,
           substring(line, 1, 8) AS CVE_PATRON, substring(line, 9, 2) AS CVE_MODALIDAD,
           substring(line, 11, 6) AS PERIODO, substring(line, 17, 9) AS CREDITO,
           substring(line, 26, 10) AS FEC_MOVTO, substring(line, 36, 2) AS TIPO_REGISTRO,
           substring(line, 38, 10) AS FEC_CAPTURA, substring(line, 48, 2) AS CVE_DELEGACION,
           substring(line, 50, 2) AS CVE_SUBDELEGACION, substring(line, 52, 2) AS CVE_DELEG_USUARIO,
           substring(line, 54, 2) AS CVE_SUBDEL_USUARIO, substring(line, 56, 8) AS USUARIO,
           substring(line, 64, 8) AS HORA_CAPTURA
    FROM lines
),
trimmed AS (
    SELECT file_name, modified_at, line_no,
           nullif(regexp_replace(CVE_PATRON, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_PATRON, nullif(regexp_replace(CVE_MODALIDAD, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_MODALIDAD,
           nullif(regexp_replace(PERIODO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS PERIODO, nullif(regexp_replace(CREDITO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CREDITO,
           nullif(regexp_replace(FEC_MOVTO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS FEC_MOVTO, nullif(regexp_replace(TIPO_REGISTRO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS TIPO_REGISTRO,
           nullif(regexp_replace(FEC_CAPTURA, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS FEC_CAPTURA, nullif(regexp_replace(CVE_DELEGACION, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_DELEGACION,
           nullif(regexp_replace(CVE_SUBDELEGACION, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_SUBDELEGACION,
           nullif(regexp_replace(CVE_DELEG_USUARIO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_DELEG_USUARIO,
           nullif(regexp_replace(CVE_SUBDEL_USUARIO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS CVE_SUBDEL_USUARIO,
           nullif(regexp_replace(USUARIO, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS USUARIO, nullif(regexp_replace(HORA_CAPTURA, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS HORA_CAPTURA
    FROM parsed
),
compared AS (
    SELECT *, row_number() OVER by_key AS position,
           lag(CVE_DELEG_USUARIO) OVER by_key AS previous_CVE_DELEG_USUARIO,
           lag(CVE_SUBDEL_USUARIO) OVER by_key AS previous_CVE_SUBDEL_USUARIO,
           lag(USUARIO) OVER by_key AS previous_USUARIO,
           lag(HORA_CAPTURA) OVER by_key AS previous_HORA_CAPTURA
    FROM trimmed
    WINDOW by_key AS (PARTITION BY CVE_PATRON, CVE_MODALIDAD, PERIODO, CREDITO, FEC_MOVTO, TIPO_REGISTRO, FEC_CAPTURA, CVE_DELEGACION, CVE_SUBDELEGACION ORDER BY modified_at, file_name, line_no)
),
changed AS (
    SELECT *, list_filter([
        CASE WHEN CVE_DELEG_USUARIO IS DISTINCT FROM previous_CVE_DELEG_USUARIO THEN 'CVE_DELEG_USUARIO' END,
        CASE WHEN CVE_SUBDEL_USUARIO IS DISTINCT FROM previous_CVE_SUBDEL_USUARIO THEN 'CVE_SUBDEL_USUARIO' END,
        CASE WHEN USUARIO IS DISTINCT FROM previous_USUARIO THEN 'USUARIO' END,
        CASE WHEN HORA_CAPTURA IS DISTINCT FROM previous_HORA_CAPTURA THEN 'HORA_CAPTURA' END
    ], lambda x: x IS NOT NULL) AS changed_fields
    FROM compared WHERE position > 1
)
SELECT file_name, line_no, CVE_PATRON, CVE_MODALIDAD, PERIODO, CREDITO, FEC_MOVTO, TIPO_REGISTRO, FEC_CAPTURA, CVE_DELEGACION, CVE_SUBDELEGACION,
       row_number() OVER (PARTITION BY CVE_PATRON, CVE_MODALIDAD, PERIODO, CREDITO, FEC_MOVTO, TIPO_REGISTRO, FEC_CAPTURA, CVE_DELEGACION, CVE_SUBDELEGACION ORDER BY modified_at, file_name, line_no) AS correction_no,
       changed_fields, previous_USUARIO AS previous_user, previous_HORA_CAPTURA AS previous_time, USUARIO, HORA_CAPTURA
FROM changed WHERE len(changed_fields) > 0
