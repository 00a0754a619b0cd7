-- The text between the first '[' and the next '[' or ']' of every message, quotes removed.
SELECT record_id, CASE WHEN strpos(des_mensaje, '[') > 0 THEN replace(split_part(split_part(substring(des_mensaje, strpos(des_mensaje, '[') + 1), '[', 1), ']', 1), '''', '') END AS value FROM payment_fields
