-- History records present more than once, with their loads.
SELECT CVE_DELEGACION, CVE_DELEGACION_ANT, PERIODO, CVE_SUBDELEGACION, CVE_SUBDELEGACION_ANT, CVE_PATRON, CVE_MODALIDAD, CREDITO, FEC_MOVTO, TIPO_REGISTRO, FEC_CAPTURA, CVE_DELEG_USUARIO, CVE_SUBDEL_USUARIO, CVE_DELEG_USUARIO_ANT, CVE_SUBDEL_USUARIO_ANT, USUARIO, HORA_CAPTURA, ANIO_PERIODO, MES_PERIODO, ANIO_CORTE, MES_CORTE,
       count(*) AS copies, count(DISTINCT fecha_carga) AS loads,
       min(fecha_carga) AS first_load, max(fecha_carga) AS last_load
FROM history_published
GROUP BY CVE_DELEGACION, CVE_DELEGACION_ANT, PERIODO, CVE_SUBDELEGACION, CVE_SUBDELEGACION_ANT, CVE_PATRON, CVE_MODALIDAD, CREDITO, FEC_MOVTO, TIPO_REGISTRO, FEC_CAPTURA, CVE_DELEG_USUARIO, CVE_SUBDEL_USUARIO, CVE_DELEG_USUARIO_ANT, CVE_SUBDEL_USUARIO_ANT, USUARIO, HORA_CAPTURA, ANIO_PERIODO, MES_PERIODO, ANIO_CORTE, MES_CORTE
HAVING count(*) > 1
