-- Runs that staged successfully but never reached history.
WITH runs AS (
    SELECT nom_tabla, fec_inicio,
           bool_or(des_capa = 'lt' AND des_estatus = 'OK') AS staged,
           bool_or(des_capa = 'te' AND des_estatus = 'OK') AS promoted,
           coalesce(bool_or(des_capa = 'te' AND des_estatus = 'ERROR'), false) AS history_failed,
           max(fec_proceso_fin) FILTER (WHERE des_capa = 'lt' AND des_estatus = 'OK') AS staged_at
    FROM load_audit GROUP BY nom_tabla, fec_inicio
),
staged_row AS (
    SELECT nom_tabla, fec_inicio, num_registros AS staged_rows FROM (
        SELECT *, row_number() OVER (PARTITION BY nom_tabla, fec_inicio ORDER BY fec_proceso_fin DESC, audit_id DESC) AS rn
        FROM load_audit WHERE des_capa = 'lt' AND des_estatus = 'OK'
    ) WHERE rn = 1
)
SELECT r.nom_tabla, r.fec_inicio, r.staged_at, s.staged_rows, r.history_failed
FROM runs r JOIN staged_row s ON s.nom_tabla = r.nom_tabla AND s.fec_inicio = r.fec_inicio
WHERE r.staged AND NOT r.promoted
