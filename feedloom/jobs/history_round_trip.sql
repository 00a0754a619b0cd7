-- The history as it reads back from a delimited export.
SELECT * FROM history_published
