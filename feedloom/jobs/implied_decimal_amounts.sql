-- Amounts with an implied decimal point, read at scales 1, 2, 5 and 6.
SELECT record_id,
       CAST((CASE WHEN regexp_full_match(imp_pago, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(imp_pago AS DECIMAL(38,12)) END) * CAST('0.1' AS DECIMAL(2,1)) AS DECIMAL(38,12)) AS value_1,
       CAST((CASE WHEN regexp_full_match(imp_pago, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(imp_pago AS DECIMAL(38,12)) END) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,12)) AS value_2,
       CAST((CASE WHEN regexp_full_match(imp_pago, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(imp_pago AS DECIMAL(38,12)) END) * CAST('0.00001' AS DECIMAL(6,5)) AS DECIMAL(38,12)) AS value_5,
       CAST((CASE WHEN regexp_full_match(imp_pago, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(imp_pago AS DECIMAL(38,12)) END) * CAST('0.000001' AS DECIMAL(7,6)) AS DECIMAL(38,12)) AS value_6
FROM payment_fields
