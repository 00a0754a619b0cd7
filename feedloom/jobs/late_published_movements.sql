-- Published movements whose period lies a year or more before their file's cut-off.
SELECT CVE_PATRON, CREDITO, PERIODO, ANIO_CORTE, MES_CORTE, months_late FROM (
    SELECT *, CAST(12 * TRY_CAST(ANIO_CORTE AS INTEGER) + TRY_CAST(MES_CORTE AS INTEGER)
                   - 12 * TRY_CAST(ANIO_PERIODO AS INTEGER) - TRY_CAST(MES_PERIODO AS INTEGER) AS INTEGER) AS months_late
    FROM ({published_detail_batch}) p
    WHERE regexp_full_match(ANIO_PERIODO, '[0-9]{4}') AND regexp_full_match(ANIO_CORTE, '[0-9]{4}')
      AND regexp_full_match(MES_PERIODO, '0[1-9]|1[0-2]') AND regexp_full_match(MES_CORTE, '0[1-9]|1[0-2]')
) WHERE months_late >= 12
