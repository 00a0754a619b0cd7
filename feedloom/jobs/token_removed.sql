-- Ids with every '0353' deleted.
SELECT record_id, replace(cve_nss, '0353', '') AS value FROM payment_fields
