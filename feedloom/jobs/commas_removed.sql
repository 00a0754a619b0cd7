-- Observations with every comma deleted.
SELECT record_id, replace(des_observacion, ',', '') AS value FROM payment_fields
