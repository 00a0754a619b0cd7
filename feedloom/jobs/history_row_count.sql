-- Row count of the history table.
SELECT 'history_published' AS table_name, count(*) AS row_count FROM history_published
