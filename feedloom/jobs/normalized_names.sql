-- File names lower-cased, spaces to underscores, accented letters to plain ones.
SELECT record_id, strip_accents(replace(lower(nom_archivo), ' ', '_')) AS value FROM payment_fields
