-- The history appended to itself.
SELECT * FROM history_published UNION ALL SELECT * FROM history_published
