-- Dates kept when real in yyyyMMdd, yyyy-MM-dd or dd/MM/yyyy; otherwise 19000101.
SELECT record_id,
       CASE WHEN (regexp_full_match(fec_ini_desc_info, '[0-9]{8}') AND try_strptime(fec_ini_desc_info, '%Y%m%d') IS NOT NULL)
              OR (regexp_full_match(fec_ini_desc_info, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(fec_ini_desc_info, '%Y-%m-%d') IS NOT NULL)
              OR (regexp_full_match(fec_ini_desc_info, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(fec_ini_desc_info, '%d/%m/%Y') IS NOT NULL)
            THEN fec_ini_desc_info ELSE '19000101' END AS value
FROM payment_fields
