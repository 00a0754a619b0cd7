-- Day counts kept when every character is a Unicode number, '0' otherwise.
SELECT record_id,
       CASE WHEN num_dias IS NULL THEN NULL
            WHEN regexp_full_match(num_dias, '\p{N}+') THEN num_dias ELSE '0' END AS value
FROM payment_fields
