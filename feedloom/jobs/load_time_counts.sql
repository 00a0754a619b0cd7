WITH staged AS (
  SELECT strftime(fec_inicio, '%Y-%m-%d %H:%M:%S.%f') AS load_time,
         num_registros AS staged_rows,
         row_number() OVER (PARTITION BY fec_inicio ORDER BY fec_proceso_fin DESC, audit_id DESC) AS r
  FROM publish_audit
  WHERE nom_tabla = 'carga_movtos' AND des_capa = 'lt' AND des_estatus = 'OK'
), appended AS (
  SELECT fecha_carga AS load_time, count(*) AS n FROM history_published GROUP BY 1
), declared AS (
  SELECT load_time, sum(CASE WHEN regexp_full_match(replace(declared_rows, ',', ''), '[0-9]{1,18}')
                             THEN CAST(replace(declared_rows, ',', '') AS BIGINT) END) AS declared_rows
  FROM totals_published GROUP BY 1
), times AS (
  SELECT load_time FROM staged UNION SELECT load_time FROM appended UNION SELECT load_time FROM declared
)
SELECT t.load_time, s.staged_rows, coalesce(a.n, 0) AS appended_rows,
       CAST(d.declared_rows AS BIGINT) AS declared_rows,
       CASE WHEN s.staged_rows IS NULL THEN 'unknown'
            WHEN coalesce(a.n, 0) = s.staged_rows THEN 'complete'
            WHEN coalesce(a.n, 0) < s.staged_rows THEN 'partial'
            ELSE 'repeated' END AS outcome
FROM times t
LEFT JOIN (SELECT * FROM staged WHERE r = 1) s USING (load_time)
LEFT JOIN appended a USING (load_time)
LEFT JOIN declared d USING (load_time)
