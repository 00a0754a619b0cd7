-- Ids with missing markers replaced by fifteen nines.
SELECT record_id,
       CASE WHEN cve_nss IS NULL OR cve_nss IN ('Null', 'None', '    ', '        ', '           ')
            THEN '999999999999999' ELSE cve_nss END AS value
FROM payment_fields
