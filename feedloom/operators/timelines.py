"""Load steps along time: runs that overlap, the last good step before a failure, busy stretches.

A window over one table's whole log, or over the whole log, would put it in one task.  Here time
is cut into spans: each span is worked through apart, and what it needs to know of earlier
ones comes from a summary with one row for each span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.audit_log import RUN_KEY

# Seconds in a span: an hour of one log is what a task holds at least.
SPAN_SECONDS = 3600


def _seconds(time: Column) -> Column:
    """Whole seconds since 1970 of a time without zone, the same in every session time zone."""
    clock = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.unix_date(time.cast("date")).cast("long") * 86400 + clock


def running_max(
    rows: DataFrame, name: str, value: Column, time: str, keys: tuple[str, ...] = (), peers: bool = True, span: int = SPAN_SECONDS
) -> DataFrame:
    """Add the largest ``value`` among a key's rows up to each row in order of ``time``.

    With ``peers``, the row itself and all rows of the same time count; without, only rows taken
    before it, those of one time in any order.  Null keys are equal.
    """
    spans = rows.withColumn("_value", value).withColumn("_span", F.floor(_seconds(F.col(time)) / span))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        spans.groupBy(*keys, "_span")
        .agg(F.max("_value").alias("_value"))
        .withColumn("_value", F.max("_value").over(earlier))
        .withColumn("_carried", F.lit(True))
    )
    # What earlier spans leave comes first in a span, as a row without a time.
    inside = Window.partitionBy(*keys, "_span").orderBy(F.col("_carried").desc_nulls_last(), time)
    if peers:
        inside = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    both = spans.unionByName(carried, allowMissingColumns=True)
    return both.withColumn(name, F.max("_value").over(inside)).where("_carried is null").drop("_value", "_span", "_carried")


def overlapping_runs(audit: DataFrame) -> DataFrame:
    """Pairs of runs that wrote one table at the same time, and for how long.

    A run lasts from its first step's start to its last step's end, staging and history steps
    alike.  One that begins just as another ends doesn't overlap it.

    Each run is listed under the one or two stretches of time, of about its own length, that it
    lies in; a later run looks up the stretch of each length in which it begins.  So a run of
    weeks takes as few rows as one of seconds, and no pairs are formed that lie far apart.
    """
    runs = (
        audit.where(F.col("des_capa").isin("lt", "te"))
        .groupBy(*RUN_KEY)
        .agg(F.min("fec_proceso_inicio").alias("start"), F.max("fec_proceso_fin").alias("end"))
        .where(F.col("start") < F.col("end"))
        .withColumn("from", _seconds(F.col("start")))
        .withColumn("to", _seconds(F.col("end")))
        .withColumn("level", F.ceil(F.log2(F.col("to") - F.col("from") + 1)).cast("int"))
    )
    width = F.pow(F.lit(2), F.col("level")).cast("long")
    covered = runs.select(
        F.col("nom_tabla"), F.col("fec_inicio").alias("run"), F.col("start").alias("first_start"), F.col("end").alias("first_end"),
        "level", F.explode(F.sequence(F.floor(F.col("from") / width), F.floor(F.col("to") / width))).alias("stretch"),
    )
    # At most one row for each power of two.
    levels = F.broadcast(runs.select("level").distinct())
    begun = runs.drop("level").join(levels).withColumn("stretch", F.floor(F.col("from") / width))
    later = (F.col("first_start") < F.col("start")) | ((F.col("first_start") == F.col("start")) & (F.col("run") < F.col("fec_inicio")))
    return covered.join(begun, ["nom_tabla", "level", "stretch"]).where(later & (F.col("start") < F.col("first_end"))).select(
        "nom_tabla",
        F.least("run", "fec_inicio").alias("first_run"),
        F.greatest("run", "fec_inicio").alias("second_run"),
        F.col("start").alias("overlap_start"),
        F.least("first_end", "end").alias("overlap_end"),
    )


def last_good_steps(audit: DataFrame) -> DataFrame:
    """Each failed step with the last good one of the same table and layer that ended by its start.

    Of good steps that ended together the one logged last counts.  The four ``good_`` columns are
    null where there was none.
    """
    good = F.struct("fec_proceso_fin", "audit_id", "fec_inicio", "num_registros")
    failed = F.col("des_estatus") == "ERROR"
    steps = audit.where(F.col("des_estatus").isin("OK", "ERROR")).select(
        "nom_tabla", "des_capa", "audit_id", failed.alias("failed"), F.when(~failed, good).alias("good"),
        F.when(failed, F.col("fec_proceso_inicio")).otherwise(F.col("fec_proceso_fin")).alias("time"),
    )
    found = running_max(steps, "last", F.col("good"), "time", ("nom_tabla", "des_capa"))
    return found.where("failed").select(
        "audit_id", "nom_tabla", "des_capa", F.col("time").alias("failed_start"),
        F.col("last.audit_id").alias("good_audit_id"),
        F.col("last.fec_inicio").alias("good_run"),
        F.col("last.fec_proceso_fin").alias("good_end"),
        F.col("last.num_registros").alias("good_rows"),
    )


def load_sessions(audit: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Stretches of time with load steps in which no pause was longer than ``gap``.

    A step that starts exactly ``gap`` after all before it have ended still belongs to them, and
    one logged as ending before it starts counts as a moment.
    """
    steps = audit.groupBy(*RUN_KEY, F.col("fec_proceso_inicio").alias("start")).agg(
        F.max(F.greatest("fec_proceso_inicio", "fec_proceso_fin")).alias("end"),
        F.coalesce(F.bool_or(F.col("des_estatus") == "ERROR"), F.lit(False)).alias("failed"),
    )
    steps = running_max(steps, "busy_until", F.col("end"), "start", peers=False)
    begins = F.col("busy_until").isNull() | (F.col("start") > F.col("busy_until") + F.expr(f"INTERVAL {gap}"))
    steps = running_max(steps, "session_start", F.when(begins, F.col("start")), "start")
    runs = steps.groupBy("session_start", *RUN_KEY).agg(F.max("end").alias("end"), F.bool_or("failed").alias("failed"))
    return runs.groupBy("session_start").agg(
        F.max("end").alias("session_end"),
        F.count(F.lit(1)).alias("runs"),
        F.array_sort(F.collect_set("nom_tabla")).alias("tables"),
        F.count_if("failed").alias("errors"),
    )
