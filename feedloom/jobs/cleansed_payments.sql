-- Every payment field cleansed in one pass.
SELECT record_id,
       CASE WHEN cve_nss IS NULL OR cve_nss IN ('Null', 'None', '    ', '        ', '           ')
            THEN '999999999999999' ELSE cve_nss END AS cve_nss,
       CASE WHEN folio_incapacidad IS NULL OR folio_incapacidad IN ('Null', 'None', '', '        ')
            THEN '0' ELSE folio_incapacidad END AS folio_incapacidad,
       CASE WHEN fec_movto_incidencia IS NULL
                 OR fec_movto_incidencia IN ('Null', 'None', '', '        ', '00000000')
            THEN '99991231' ELSE fec_movto_incidencia END AS fec_movto_incidencia,
       CASE WHEN (regexp_full_match(fec_ini_desc_info, '[0-9]{8}') AND try_strptime(fec_ini_desc_info, '%Y%m%d') IS NOT NULL)
              OR (regexp_full_match(fec_ini_desc_info, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(fec_ini_desc_info, '%Y-%m-%d') IS NOT NULL)
              OR (regexp_full_match(fec_ini_desc_info, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(fec_ini_desc_info, '%d/%m/%Y') IS NOT NULL)
            THEN fec_ini_desc_info ELSE '19000101' END AS fec_ini_desc_info,
       CAST((CASE WHEN regexp_full_match(imp_pago, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(imp_pago AS DECIMAL(38,12)) END) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,12)) AS imp_pago,
       CASE WHEN regexp_matches(val_codificado, '^[0-9A-Za-z]{3}')
            THEN CAST(CAST(3844 * (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substring(val_codificado, 1, 1)) - 1)
                         + 62 * (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substring(val_codificado, 2, 1)) - 1)
                         + (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substring(val_codificado, 3, 1)) - 1) AS DECIMAL(10,0))
                      * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(10,2))
            ELSE CAST(0 AS DECIMAL(10,2)) END AS val_codificado,
       CASE WHEN num_dias IS NULL THEN NULL
            WHEN regexp_full_match(num_dias, '\p{N}+') THEN num_dias ELSE '0' END AS num_dias,
       CASE WHEN cve_tipo = '0' THEN '99' ELSE cve_tipo END AS cve_tipo,
       trim(replace(replace(replace(
           translate(substring(des_observacion, 1, 32767), '$_\|,"}@', '  '),
           '     ????', ''), '?', ''), 'yyyymmdd', ''), ' ') AS des_observacion,
       strip_accents(replace(lower(nom_archivo), ' ', '_')) AS nom_archivo,
       CASE WHEN strpos(des_mensaje, '[') > 0 THEN replace(split_part(split_part(substring(des_mensaje, strpos(des_mensaje, '[') + 1), '[', 1), ']', 1), '''', '') END AS error_code
FROM payment_fields
