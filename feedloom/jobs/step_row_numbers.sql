-- Every step's 1-based rank by step_id, as text.
SELECT step_id, CAST(row_number() OVER (ORDER BY step_id) AS VARCHAR) AS row_num FROM step_outcomes
