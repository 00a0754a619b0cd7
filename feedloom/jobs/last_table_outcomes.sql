-- Last logged outcome of every table and layer, and its number of runs.
SELECT nom_tabla, des_capa, des_estatus AS last_status, fec_proceso_fin AS last_end,
       num_registros AS last_rows, des_error AS last_error, runs
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY nom_tabla, des_capa ORDER BY fec_proceso_fin DESC, audit_id DESC) AS rn,
           count(DISTINCT fec_inicio) OVER (PARTITION BY nom_tabla, des_capa) AS runs
    FROM load_audit
) WHERE rn = 1
