"""Repairs of the history table: faulty loads taken out, lost rows brought back from exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.errors import LoadError
from feedloom.operators.history import load_time_counts
from feedloom.plans.auditing import AuditLog, now
from feedloom.session import broadcast_if_small, cut_lineage
from feedloom.sinks.tables import append_rows, overwrite_table, read_table, replace_partitions
from feedloom.sources.delimited import header_names, parse_delimited_lines

# Partition column of the tables that keep withdrawn rows.
WITHDRAWN_LOAD = "withdrawn_load"


def _finish(spark: SparkSession, table: str) -> None:
    """Put the rows that stay in place of the whole table, if they are there."""
    kept = f"{table}_kept"
    if spark.catalog.tableExists(kept):
        read_table(spark, kept).write.insertInto(table, overwrite=True)
        spark.catalog.refreshTable(table)
        spark.sql(f"DROP TABLE {kept}")


def _withdraw(spark: SparkSession, table: str, column: str, faulty: DataFrame) -> None:
    """Move rows whose ``column`` is a faulty load time to a table of their own.

    Both parts are written before the table is touched, so a stop at any point loses nothing.
    """
    rows = read_table(spark, table)
    times = faulty.select(F.col("load_time").alias(column))
    gone = rows.join(times, column, "left_semi").select(*rows.columns, F.col(column).alias(WITHDRAWN_LOAD))
    if gone.isEmpty():
        return
    if spark.catalog.tableExists(f"{table}_withdrawn"):
        replace_partitions(spark, gone, f"{table}_withdrawn")
    else:
        gone.write.format("parquet").partitionBy(WITHDRAWN_LOAD).saveAsTable(f"{table}_withdrawn")
    overwrite_table(rows.join(times, column, "left_anti").select(*rows.columns), f"{table}_kept")
    _finish(spark, table)


def withdraw_faulty_loads(spark: SparkSession, publish_log: DataFrame, history: str, totals: str, audit: AuditLog) -> None:
    """Take loads that history holds in part or more than once out of the history and totals tables.

    ``publish_log`` tells what each load staged.  Loads that are complete, or of which nothing is
    known, keep all their rows.  Withdrawn rows go to ``<table>_withdrawn``, by load time.  Both tables are
    audited; a failure is audited and raised.  After a stop, the next run ends with the tables that
    an unbroken one leaves, provided that nothing was loaded in between.
    """
    for table in (totals, history):
        _finish(spark, table)
    counts = load_time_counts(publish_log, read_table(spark, history), read_table(spark, totals))
    faulty = broadcast_if_small(cut_lineage(counts.where(F.col("outcome").isin("partial", "repeated")).select("load_time")))
    # What is faulty shows in history, so history is changed last.
    for table, column in ((totals, "load_time"), (history, "fecha_carga")):
        started = now()
        try:
            _withdraw(spark, table, column, faulty)
        except Exception as exc:
            audit.step("withdrawal", table, started, exc, "1.0")
            raise LoadError("1.0", f"withdrawal from {table} failed: {exc}") from exc
        audit.step("withdrawal", table, started, row_count=read_table(spark, table).count())


def lost_rows(lines: DataFrame, history: DataFrame, columns=layout.PUBLISHED_COLUMNS) -> DataFrame:
    """Rows of export files that ``history`` lacks, as often as it lacks them.

    Exported values lose outer spaces and control characters, and empty ones are null.  A row found in
    several export folders was exported again, so the folder with most copies of it tells how many
    there should be.
    """
    folder = F.regexp_extract("export_path", "^(?s:.*)/", 0).alias("_folder")
    exported = parse_delimited_lines(lines, header_names(lines), keep=("export_path",))
    clean = [F.nullif(F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", ""), F.lit("")).alias(c) for c in columns]
    saved = exported.select(folder, *clean).groupBy("_folder", *columns).agg(F.count(F.lit(1)).alias("n"))
    there = history.select(F.lit(None).cast("string").alias("_folder"), *columns).groupBy("_folder", *columns).agg(F.count(F.lit(1)).alias("n"))
    held = F.col("_folder").isNull()
    lacking = saved.unionByName(there).groupBy(*columns).agg(
        (F.max(F.when(~held, F.col("n"))) - F.coalesce(F.max(F.when(held, F.col("n"))), F.lit(0))).alias("n")
    )
    return lacking.where("n > 0").withColumn("_", F.explode(F.sequence(F.lit(1), F.col("n")))).select(*columns)


def recover_history(spark: SparkSession, lines: DataFrame, history: str, audit: AuditLog) -> None:
    """Append the rows that saved exports hold and the history table has lost.

    They are worked out first and appended in one write, so a run after a stop, or a second one, finds
    what is there by then and doubles nothing.  The write is audited; a failure is audited and raised.
    """
    started = now()
    try:
        append_rows(cut_lineage(lost_rows(lines, read_table(spark, history))), history)
    except Exception as exc:
        audit.step("recovery", history, started, exc, "1.0")
        raise LoadError("1.0", f"recovery of {history} failed: {exc}") from exc
    audit.step("recovery", history, started, row_count=read_table(spark, history).count())
