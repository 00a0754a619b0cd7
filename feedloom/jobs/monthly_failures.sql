-- Logged failures per month of run start and error class.
SELECT CAST(date_trunc('month', fec_inicio) AS DATE) AS month_start, num_error,
       count(*) AS failures,
       count(DISTINCT (nom_tabla, fec_inicio)) AS runs,
       count(DISTINCT nom_tabla) AS tables,
       list_sort(list_distinct(list(des_capa))) AS layers
FROM load_audit WHERE des_estatus = 'ERROR'
GROUP BY 1, 2
