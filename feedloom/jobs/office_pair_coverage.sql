-- Published rows and employers per office pair of the detail batch, and whether it was remapped.
SELECT CVE_DELEGACION, CVE_SUBDELEGACION, CVE_DELEGACION_ANT, CVE_SUBDELEGACION_ANT,
       count(*) AS rows, count(DISTINCT CVE_PATRON) AS employers,
       coalesce(CVE_DELEGACION_ANT <> CVE_DELEGACION OR CVE_SUBDELEGACION_ANT <> CVE_SUBDELEGACION, false) AS remapped
FROM ({published_detail_batch}) p
GROUP BY CVE_DELEGACION, CVE_SUBDELEGACION, CVE_DELEGACION_ANT, CVE_SUBDELEGACION_ANT
