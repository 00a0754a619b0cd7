-- Every failed step with the last good step of its table and layer that ended by its start.
SELECT f.audit_id, f.nom_tabla, f.des_capa, f.fec_proceso_inicio AS failed_start, g.audit_id AS good_audit_id,
       g.fec_inicio AS good_run, g.fec_proceso_fin AS good_end, g.num_registros AS good_rows
FROM load_audit f
LEFT JOIN load_audit g
    ON g.des_estatus = 'OK' AND g.nom_tabla = f.nom_tabla AND g.des_capa = f.des_capa
    AND g.fec_proceso_fin <= f.fec_proceso_inicio
WHERE f.des_estatus = 'ERROR'
QUALIFY row_number() OVER (PARTITION BY f.audit_id ORDER BY g.fec_proceso_fin DESC NULLS LAST, g.audit_id DESC) = 1
