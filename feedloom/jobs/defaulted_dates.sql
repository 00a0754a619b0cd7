-- Movement dates with missing markers replaced by 99991231.
SELECT record_id,
       CASE WHEN fec_movto_incidencia IS NULL
                 OR fec_movto_incidencia IN ('Null', 'None', '', '        ', '00000000')
            THEN '99991231' ELSE fec_movto_incidencia END AS value
FROM payment_fields
