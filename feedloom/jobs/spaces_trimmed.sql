-- Observations without leading and trailing spaces.
SELECT record_id, trim(des_observacion, ' ') AS value FROM payment_fields
