"""Reports over the published history: reloaded records, counts by cut-off, late movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom import layout


def history_reload_duplicates(history: DataFrame, columns=layout.DATA_COLUMNS) -> DataFrame:
    """Records loaded more than once: copies, distinct loads, first and last load time.

    Grouping treats null as equal to null and compares text exactly.
    """
    return (
        history.groupBy(*columns)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("fecha_carga").alias("loads"),
            F.min("fecha_carga").alias("first_load"),
            F.max("fecha_carga").alias("last_load"),
        )
        .where(F.col("copies") > 1)
    )


def history_counts_by_cutoff(history: DataFrame) -> DataFrame:
    """Records, distinct employers and distinct (employer, credit) pairs per cut-off and office."""
    return history.groupBy("ANIO_CORTE", "MES_CORTE", "CVE_DELEGACION_ANT").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("CVE_PATRON").alias("employers"),
        F.count_distinct("CVE_PATRON", "CREDITO").alias("credits"),
    )


def late_movements(published: DataFrame, min_months: int = 12) -> DataFrame:
    """Published movements whose period lies ``min_months`` or more before the file's cut-off."""
    year_ok = F.col("ANIO_PERIODO").rlike(r"^[0-9]{4}$") & F.col("ANIO_CORTE").rlike(r"^[0-9]{4}$")
    month = r"^(0[1-9]|1[0-2])$"
    month_ok = F.col("MES_PERIODO").rlike(month) & F.col("MES_CORTE").rlike(month)

    def months(y, m):
        return F.col(y).try_cast("int") * 12 + F.col(m).try_cast("int")

    valid = published.where(F.coalesce(year_ok & month_ok, F.lit(False)))
    late = valid.withColumn("months_late", months("ANIO_CORTE", "MES_CORTE") - months("ANIO_PERIODO", "MES_PERIODO"))
    return late.where(F.col("months_late") >= min_months).select(
        "CVE_PATRON", "CREDITO", "PERIODO", "ANIO_CORTE", "MES_CORTE", F.col("months_late").cast("int")
    )


def load_time_counts(audit: DataFrame, history: DataFrame, totals: DataFrame, table: str = "carga_movtos") -> DataFrame:
    """What each load staged, appended to history and had declared, by load time.

    ``staged_rows`` comes from the load's last successful staging row in the audit log (null
    without one), ``appended_rows`` counts its rows in history, and ``declared_rows`` adds up the
    readable counts of its control files (null without any).
    """
    staged = (
        audit.where((F.col("nom_tabla") == table) & (F.col("des_capa") == "lt") & (F.col("des_estatus") == "OK"))
        .groupBy(F.date_format("fec_inicio", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("load_time"))
        .agg(F.max_by("num_registros", F.struct("fec_proceso_fin", "audit_id")).alias("staged_rows"))
    )
    appended = history.groupBy(F.col("fecha_carga").alias("load_time")).agg(F.count(F.lit(1)).alias("appended"))
    digits = F.replace("declared_rows", F.lit(","), F.lit(""))
    declared = totals.groupBy("load_time").agg(
        F.sum(F.when(digits.rlike(r"^[0-9]{1,18}\z"), digits.try_cast("bigint"))).alias("declared_rows")
    )
    both = staged.join(appended, "load_time", "full").join(declared, "load_time", "full")
    rows = F.coalesce("appended", F.lit(0))
    outcome = (
        F.when(F.col("staged_rows").isNull(), "unknown")
        .when(rows == F.col("staged_rows"), "complete")
        .when(rows < F.col("staged_rows"), "partial")
        .otherwise("repeated")
    )
    return both.select("load_time", "staged_rows", rows.alias("appended_rows"), "declared_rows", outcome.alias("outcome"))
