-- Logged steps per layer and status.
SELECT des_capa, des_estatus, count(*) AS steps FROM load_audit GROUP BY des_capa, des_estatus
