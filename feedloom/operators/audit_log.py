"""Reports over the audit log: table status, run outcomes, failures, pending promotions.

The log has one row per logged step.  A run is one table and one run start
(``nom_tabla``, ``fec_inicio``).  Every report is one or two grouped aggregations with
partial (map-side) aggregation, so a table logged millions of times costs one small
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_KEY = ("nom_tabla", "fec_inicio")

# Columns that differ between two copies of one logged step.
COPY_VARYING = ("audit_id", "nom_grupo", "fec_fin")


def latest_table_status(audit: DataFrame) -> DataFrame:
    """Last logged outcome of each (table, layer): latest step end, then highest audit id."""
    last = F.max_by(
        F.struct("des_estatus", "fec_proceso_fin", "num_registros", "des_error"),
        F.struct("fec_proceso_fin", "audit_id"),
    )
    return (
        audit.groupBy("nom_tabla", "des_capa")
        .agg(last.alias("_last"), F.count_distinct("fec_inicio").alias("runs"))
        .select(
            "nom_tabla",
            "des_capa",
            F.col("_last.des_estatus").alias("last_status"),
            F.col("_last.fec_proceso_fin").alias("last_end"),
            F.col("_last.num_registros").alias("last_rows"),
            F.col("_last.des_error").alias("last_error"),
            "runs",
        )
    )


def logged_steps(audit: DataFrame) -> DataFrame:
    """The log with copies of one step (same values but for id, group and log time) removed."""
    return audit.dropDuplicates([c for c in audit.columns if c not in COPY_VARYING])


def run_status_summary(audit: DataFrame) -> DataFrame:
    """Each run's steps and errors, whether it staged and promoted, and its outcome."""
    steps = logged_steps(audit)
    ok = F.col("des_estatus") == "OK"
    runs = steps.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("des_estatus") == "ERROR").alias("errors"),
        F.coalesce(F.bool_or((F.col("des_capa") == "lt") & ok), F.lit(False)).alias("staged"),
        F.coalesce(F.bool_or((F.col("des_capa") == "te") & ok), F.lit(False)).alias("promoted"),
        F.max("fec_proceso_fin").alias("ended_at"),
    )
    outcome = (
        F.when(F.col("errors") > 0, F.lit("failed"))
        .when(F.col("promoted"), F.lit("complete"))
        .otherwise(F.lit("stopped"))
    )
    return runs.select(*RUN_KEY, "steps", "errors", "staged", "promoted", outcome.alias("outcome"), "ended_at")


def failure_report(audit: DataFrame) -> DataFrame:
    """Logged failures per month of run start and error class, copies counted."""
    failures = audit.where(F.col("des_estatus") == "ERROR")
    return failures.groupBy(
        F.trunc(F.col("fec_inicio").cast("date"), "month").alias("month_start"), "num_error"
    ).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("nom_tabla", "fec_inicio").alias("runs"),
        F.count_distinct("nom_tabla").alias("tables"),
        F.array_sort(F.collect_set("des_capa")).alias("layers"),
    )


def pending_promotions(audit: DataFrame) -> DataFrame:
    """Runs that staged successfully but never reached history, so a restart can promote them."""
    ok = F.col("des_estatus") == "OK"
    staged_ok = (F.col("des_capa") == "lt") & ok
    runs = audit.groupBy(*RUN_KEY).agg(
        F.bool_or(staged_ok).alias("_staged"),
        F.bool_or((F.col("des_capa") == "te") & ok).alias("_promoted"),
        F.coalesce(F.bool_or((F.col("des_capa") == "te") & (F.col("des_estatus") == "ERROR")), F.lit(False)).alias(
            "history_failed"
        ),
        F.max(F.when(staged_ok, F.col("fec_proceso_fin"))).alias("staged_at"),
        F.max_by(
            F.col("num_registros"), F.when(staged_ok, F.struct("fec_proceso_fin", "audit_id"))
        ).alias("staged_rows"),
    )
    return runs.where(F.col("_staged") & ~F.col("_promoted")).select(
        *RUN_KEY, "staged_at", "staged_rows", "history_failed"
    )
