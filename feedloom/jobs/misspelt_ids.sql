-- Payment ids one added, dropped, replaced or swapped character apart, one of them well formed.
WITH ids AS (
    SELECT trim(cve_nss, ' ') AS id, count(*) AS n FROM payment_fields
    WHERE trim(cve_nss, ' ') NOT IN ('', 'Null', 'None') GROUP BY 1
)
SELECT a.id, b.id AS other_id, a.n AS id_records, b.n AS other_records
FROM ids a JOIN ids b ON a.id < b.id AND damerau_levenshtein(a.id, b.id) = 1
WHERE regexp_full_match(a.id, '[0-9]{11}') OR regexp_full_match(b.id, '[0-9]{11}')
