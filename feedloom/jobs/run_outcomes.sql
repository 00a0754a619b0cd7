-- Every run's logged steps, errors, staging and promotion flags and outcome.
WITH steps AS (
    SELECT DISTINCT id_proceso, nom_tabla, nom_fuente, nom_proceso, des_proceso, des_capa, nom_usuario,
           fec_inicio, fec_proceso_inicio, fec_proceso_fin, num_registros, num_error, des_error,
           num_advertencia, des_advertencia, des_estatus
    FROM load_audit
),
runs AS (
    SELECT nom_tabla, fec_inicio, count(*) AS steps,
           count(*) FILTER (WHERE des_estatus = 'ERROR') AS errors,
           coalesce(bool_or(des_capa = 'lt' AND des_estatus = 'OK'), false) AS staged,
           coalesce(bool_or(des_capa = 'te' AND des_estatus = 'OK'), false) AS promoted,
           max(fec_proceso_fin) AS ended_at
    FROM steps GROUP BY nom_tabla, fec_inicio
)
SELECT nom_tabla, fec_inicio, steps, errors, staged, promoted,
       CASE WHEN errors > 0 THEN 'failed' WHEN promoted THEN 'complete' ELSE 'stopped' END AS outcome,
       ended_at
FROM runs
