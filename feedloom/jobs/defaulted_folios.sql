-- Folios with missing markers replaced by '0'.
SELECT record_id,
       CASE WHEN folio_incapacidad IS NULL OR folio_incapacidad IN ('Null', 'None', '', '        ')
            THEN '0' ELSE folio_incapacidad END AS value
FROM payment_fields
