-- Stretches of load steps without a pause of more than 30 minutes.
WITH steps AS (
    SELECT *, fec_proceso_inicio AS s, greatest(fec_proceso_inicio, fec_proceso_fin) AS e FROM load_audit
),
marked AS (
    SELECT *, s > max(e) OVER (ORDER BY s, audit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              + INTERVAL 30 MINUTE AS apart
    FROM steps
),
numbered AS (
    SELECT *, sum(CASE WHEN apart THEN 1 ELSE 0 END) OVER (ORDER BY s, audit_id ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT min(s) AS session_start, max(e) AS session_end, count(DISTINCT (nom_tabla, fec_inicio)) AS runs,
       list_sort(list(DISTINCT nom_tabla)) AS tables,
       count(DISTINCT (nom_tabla, fec_inicio)) FILTER (WHERE des_estatus = 'ERROR') AS errors
FROM numbered GROUP BY session
