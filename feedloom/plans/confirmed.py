"""Publishing of only those detail files whose control files confirm their line count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.operators.profiling import reconcile_control_totals
from feedloom.operators.records import load_time_text
from feedloom.plans.auditing import AuditLog
from feedloom.plans.detail import load_detail
from feedloom.plans.publish import publish_batch
from feedloom.session import broadcast_if_small, cut_lineage
from feedloom.sinks.tables import append_rows, history_name, overwrite_table, read_table
from feedloom.sources.landing import DETAIL, route_files

PUBLISHED_SCHEMA = "file_name string, load_time string"


def confirmations(files: DataFrame, lines: DataFrame, folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Every detail file and why it must be held back: ``reason`` is null for a confirmed one.

    A file is confirmed if it has control files and all of them declare the lines it has.  Else the
    reason is ``no_control``, ``no_count`` (one can't be read) or ``mismatch``.
    """
    status = reconcile_control_totals(files, lines, folder).groupBy(F.col("detail_file").alias("file_name")).agg(
        F.collect_set("status").alias("found")
    )
    reason = (
        F.when(F.col("found").isNull(), "no_control")
        .when(F.array_contains("found", "no_count"), "no_count")
        .when(F.array_contains("found", "mismatch"), "mismatch")
    )
    details = route_files(files, folder).where(F.col("kind") == DETAIL).select("file_name").distinct()
    return details.join(status, "file_name", "left").select("file_name", reason.alias("reason"))


def publish_confirmed_files(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    load_ts,
    staging: str,
    published_table: str,
    held_table: str,
    audit: AuditLog,
    folder: str = layout.LANDING_FOLDER,
) -> str:
    """Publish the confirmed detail files that no earlier run has published; returns the history table.

    ``held_table`` is replaced by the files that wait for a control file to confirm them, with the reason.
    ``published_table`` lists files with the load time they were published under.  They are listed
    before the batch is written, and count as published once history has rows of that time: a run that
    stopped in between is made up for by the next one, and nothing is published twice.
    """
    history = history_name(staging)
    if not spark.catalog.tableExists(published_table):
        overwrite_table(spark.createDataFrame([], PUBLISHED_SCHEMA), published_table)
    state = cut_lineage(confirmations(files, lines, folder))  # one row for each file
    overwrite_table(state.where("reason is not null"), held_table)
    loaded = read_table(spark, history).select(F.col("fecha_carga").alias("load_time")).distinct()
    done = read_table(spark, published_table).join(loaded, "load_time", "left_semi")
    new = cut_lineage(state.where("reason is null").join(done, "file_name", "left_anti").select("file_name"))
    if new.isEmpty():
        return history
    append_rows(new.select("file_name", F.lit(load_time_text(load_ts))), published_table)
    batch = load_detail(files.join(broadcast_if_small(new), "file_name", "left_semi"), lines, load_ts, folder)
    return publish_batch(spark, batch, staging, audit, history)
