-- The 22 published data columns of the detail batch, without the last two load columns.
SELECT * EXCLUDE (fecha_carga, fecha_proceso) FROM ({published_detail_batch}) p
