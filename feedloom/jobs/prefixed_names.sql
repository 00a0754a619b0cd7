-- File names with the 'RSUA' prefix.
SELECT record_id, 'RSUA' || nom_archivo AS value FROM payment_fields
