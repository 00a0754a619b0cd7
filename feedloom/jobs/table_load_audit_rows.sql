-- Audit rows of steps that wrote a staging (lt) or history (te) table; group id and log time left out.
SELECT s.step_id, 7 AS id_proceso,
       substring(s.table_name, strpos(s.table_name, '.') + 1) AS nom_tabla,
       s.source_name AS nom_fuente,
       s.process_name || '-' || substring(s.table_name, strpos(s.table_name, '.') + 1) AS nom_proceso,
       s.process_name || '-' || substring(s.table_name, strpos(s.table_name, '.') + 1) AS des_proceso,
       substring(s.table_name, 1, 2) AS des_capa,
       s.user_name AS nom_usuario,
       s.run_started_at AS fec_inicio, s.step_started_at AS fec_proceso_inicio, s.step_ended_at AS fec_proceso_fin,
       CASE WHEN s.table_name = 'te_recaudo.carga_movtos' THEN (SELECT count(*) FROM history_published) END AS num_registros,
       CASE WHEN s.error_code IS NULL THEN 0 ELSE TRY_CAST(substring(s.error_code, 1, 1) AS INTEGER) END AS num_error,
       CASE WHEN coalesce(s.error_text, '') <> ''
            THEN substring(coalesce(c.label, '') || '-' || s.error_text, 1, 149) ELSE '' END AS des_error,
       0 AS num_advertencia, '' AS des_advertencia,
       CASE WHEN coalesce(s.error_text, '') <> '' THEN 'ERROR' ELSE 'OK' END AS des_estatus
FROM step_outcomes s LEFT JOIN error_catalog c ON c.code = s.error_code
WHERE strpos(s.table_name, '.') > 0 AND substring(split_part(s.table_name, '.', 1), 1, 2) IN ('lt', 'te')
