-- Observations scrubbed: cut to 32767 characters, '$' and '_' to spaces, junk characters and markers deleted, trimmed.
SELECT record_id,
       trim(replace(replace(replace(
           translate(substring(des_observacion, 1, 32767), '$_\|,"}@', '  '),
           '     ????', ''), '?', ''), 'yyyymmdd', ''), ' ') AS value
FROM payment_fields
