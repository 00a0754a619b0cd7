-- Audit rows of steps without a table; group id and log time left out.
SELECT s.step_id, 7 AS id_proceso, s.process_name AS nom_tabla, s.source_name AS nom_fuente,
       s.process_name AS nom_proceso, s.step_description AS des_proceso, 'la' AS des_capa,
       s.user_name AS nom_usuario,
       s.run_started_at AS fec_inicio, s.step_started_at AS fec_proceso_inicio, s.step_ended_at AS fec_proceso_fin,
       CAST(0 AS BIGINT) AS num_registros,
       CASE WHEN s.error_code IS NULL THEN 0 ELSE TRY_CAST(substring(s.error_code, 1, 1) AS INTEGER) END AS num_error,
       CASE WHEN coalesce(s.error_text, '') <> ''
            THEN substring(coalesce(c.label, '') || '-' || s.error_text, 1, 149) ELSE '' END AS des_error,
       0 AS num_advertencia, '' AS des_advertencia,
       CASE WHEN coalesce(s.error_text, '') <> '' THEN 'ERROR' ELSE 'OK' END AS des_estatus
FROM step_outcomes s LEFT JOIN error_catalog c ON c.code = s.error_code
WHERE s.table_name IS NULL
