-- The ten employers with most history rows in each cut-off month, with their share of it.
WITH counted AS (
    SELECT ANIO_CORTE, MES_CORTE, CVE_PATRON, count(*) AS records FROM history_published GROUP BY ALL
),
shares AS (
    SELECT *, records / sum(records) OVER (PARTITION BY ANIO_CORTE, MES_CORTE) AS share FROM counted
)
SELECT ANIO_CORTE, MES_CORTE, row_number() OVER (PARTITION BY ANIO_CORTE, MES_CORTE ORDER BY records DESC, CVE_PATRON) AS position,
       CVE_PATRON, records, share
FROM shares WHERE CVE_PATRON IS NOT NULL
QUALIFY position <= 10
