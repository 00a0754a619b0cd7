-- The first three characters of each code read as base 62, divided by 100.
SELECT record_id,
       CASE WHEN regexp_matches(val_codificado, '^[0-9A-Za-z]{3}')
            THEN CAST(CAST(3844 * (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substring(val_codificado, 1, 1)) - 1)
                         + 62 * (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substring(val_codificado, 2, 1)) - 1)
                         + (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substring(val_codificado, 3, 1)) - 1) AS DECIMAL(10,0))
                      * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(10,2))
            ELSE CAST(0 AS DECIMAL(10,2)) END AS value
FROM payment_fields
