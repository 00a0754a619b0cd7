-- Error code, message and catalogue label of every step with error text.
WITH failed AS (
    SELECT step_id, error_text,
           strpos(error_text, '[') > 0 AND strpos(error_text, '(') > 0 AS structured
    FROM step_outcomes WHERE error_text IS NOT NULL AND error_text <> ''
),
split AS (
    SELECT step_id,
           CASE WHEN structured THEN replace(split_part(split_part(substring(error_text, strpos(error_text, '[') + 1), '[', 1), ']', 1), '''', '')
                ELSE '0' END AS error_id,
           CASE WHEN structured THEN replace(split_part(split_part(substring(error_text, strpos(error_text, '(') + 1), '(', 1), ',', 1), '''', '')
                ELSE error_text END AS message
    FROM failed
)
SELECT s.step_id, s.error_id, s.message, c.label
FROM split s LEFT JOIN error_catalog c ON c.code = s.error_id
