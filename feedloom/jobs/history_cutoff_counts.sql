-- History records, employers and credits per cut-off month and earlier office.
SELECT ANIO_CORTE, MES_CORTE, CVE_DELEGACION_ANT,
       count(*) AS records,
       count(DISTINCT CVE_PATRON) AS employers,
       count(DISTINCT (CVE_PATRON, CREDITO)) FILTER (WHERE CVE_PATRON IS NOT NULL AND CREDITO IS NOT NULL) AS credits
FROM history_published
GROUP BY ANIO_CORTE, MES_CORTE, CVE_DELEGACION_ANT
