-- Pairs of runs of one table whose times overlap.
WITH runs AS (
    SELECT nom_tabla, fec_inicio, min(fec_proceso_inicio) AS s, max(fec_proceso_fin) AS e
    FROM load_audit WHERE des_capa IN ('lt', 'te') GROUP BY ALL
)
SELECT a.nom_tabla, a.fec_inicio AS first_run, b.fec_inicio AS second_run,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM runs a JOIN runs b ON a.nom_tabla = b.nom_tabla AND a.fec_inicio < b.fec_inicio
WHERE greatest(a.s, b.s) < least(a.e, b.e)
