-- Type codes with exactly '0' recoded to '99'.
SELECT record_id, CASE WHEN cve_tipo = '0' THEN '99' ELSE cve_tipo END AS value FROM payment_fields
