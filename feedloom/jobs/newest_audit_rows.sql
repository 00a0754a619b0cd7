-- The 100 audit rows with the highest audit_id.
SELECT * FROM load_audit ORDER BY audit_id DESC LIMIT 100
