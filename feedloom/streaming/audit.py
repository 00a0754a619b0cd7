"""Audit rows as a stream: step outcomes audited once each, table status and stuck loads kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.audit import AUDIT_COLUMNS, AUDIT_SCHEMA, audit_steps
from feedloom.plans.auditing import STEP_SCHEMA, append_audit_rows
from feedloom.plans.current import TOUCHED_PARTITIONS_LIMIT, in_partitions, merge_in_place
from feedloom.session import cut_lineage
from feedloom.sinks.tables import overwrite_table, read_table, replace_partitions
from feedloom.streaming.ledger import BatchLedger

# Where a step audit keeps which audit row belongs to which step.
_STEP_ROWS = "step_id bigint, nom_grupo string"


def stream_step_audit(
    spark: SparkSession,
    steps_source: str,
    catalog: DataFrame,
    audit_table: str,
    checkpoint: str,
    table_counts=None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Audit every arriving step outcome once and append the rows to the audit table.

    All rows of a micro-batch carry its logging time.  A replay after a stop finds that time in the
    table and appends nothing, so each step is audited exactly once.  Audit rows have no step id;
    ``audited_steps`` finds it again.
    """
    checkpoint = checkpoint.rstrip("/")
    ledger = BatchLedger(spark, f"{checkpoint}/ledger")

    def logged(time: str) -> bool:
        return not read_table(spark, audit_table).where(F.col("fec_fin") == F.lit(time).cast("timestamp_ntz")).isEmpty()

    def audit(batch: DataFrame, batch_id: int) -> None:
        logged_at = ledger.begin(batch_id, logged)
        if logged_at is None:
            return
        rows = cut_lineage(audit_steps(batch, catalog, table_counts))
        # Ids that a stopped try left here belong to no audit row and are never found again.
        rows.select("step_id", "nom_grupo").write.mode("append").parquet(f"{checkpoint}/steps")
        if not rows.isEmpty():
            append_audit_rows(read_table(spark, audit_table), rows.drop("step_id"), logged_at).write.insertInto(audit_table)
        ledger.finish(batch_id, logged_at)

    steps = spark.readStream.schema(STEP_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(steps_source)
    writer = steps.writeStream.foreachBatch(audit).option("checkpointLocation", f"{checkpoint}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def audited_steps(spark: SparkSession, audit_table: str, checkpoint: str) -> DataFrame:
    """The audit rows that a step audit with this checkpoint has appended, with their step ids."""
    steps = spark.read.schema(_STEP_ROWS).parquet(f"{checkpoint.rstrip('/')}/steps")
    return steps.join(read_table(spark, audit_table), "nom_grupo").select("step_id", *AUDIT_COLUMNS)


RUN_KEY = ("nom_tabla", "des_capa", "fec_inicio")


def run_status_updates(audit_rows: DataFrame) -> DataFrame:
    """Per (table, layer, run start): the run's latest step, with the run's month."""
    last = F.max(F.struct("fec_proceso_fin", "audit_id", "des_estatus", "num_registros", "des_error"))
    return audit_rows.groupBy(*RUN_KEY).agg(last.alias("last")).withColumn(
        "run_month", F.date_format("fec_inicio", "yyyy-MM")
    )


def merge_runs(spark: SparkSession, updates: DataFrame, runs_table: str) -> None:
    """Fold run updates into the run table, rewriting only the months they touch.

    Taking the maximum step per run is idempotent, so merging the same updates twice (a
    replayed micro-batch) leaves the table as it was.
    """
    if not spark.catalog.tableExists(runs_table):
        updates.write.format("parquet").partitionBy("run_month").saveAsTable(runs_table)
        return
    months = [r[0] for r in updates.select("run_month").distinct().limit(TOUCHED_PARTITIONS_LIMIT + 1).collect()]
    existing = read_table(spark, runs_table)
    if len(months) <= TOUCHED_PARTITIONS_LIMIT:
        existing = existing.where(in_partitions("run_month", months))
    merged = (
        existing.unionByName(updates)
        .groupBy(*RUN_KEY, "run_month")
        .agg(F.max("last").alias("last"))
        .select(*RUN_KEY, "last", "run_month")
    )
    replace_partitions(spark, cut_lineage(merged), runs_table)


def status_from_runs(runs: DataFrame) -> DataFrame:
    """Latest outcome of every (table, layer) from its runs' latest steps."""
    return runs.groupBy("nom_tabla", "des_capa").agg(
        F.max("last").alias("_last"), F.count(F.lit(1)).alias("runs")
    ).select(
        "nom_tabla",
        "des_capa",
        F.col("_last.des_estatus").alias("last_status"),
        F.col("_last.fec_proceso_fin").alias("last_end"),
        F.col("_last.num_registros").alias("last_rows"),
        F.col("_last.des_error").alias("last_error"),
        F.col("runs").cast("bigint"),
    )


def stream_audit_status(
    spark: SparkSession,
    audit_source: str,
    runs_table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each run's latest step current as audit rows stream in, in any order.

    Each micro-batch reduces its rows to one latest step per run and folds them into
    ``runs_table`` (partitioned by run month), which is the durable state across
    restarts; ``status_from_runs`` over that table gives the current status of every
    table and layer.  Late rows only rewrite their own month.
    """
    rows = spark.readStream.schema(AUDIT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(audit_source)

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_runs(spark, run_status_updates(batch), runs_table)

    writer = rows.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _first_ends(audit_rows: DataFrame) -> DataFrame:
    """When each run first finished staging and history, and when it was last logged."""
    ok = F.col("des_estatus") == "OK"
    return audit_rows.groupBy("nom_tabla", "fec_inicio").agg(
        F.min(F.when(ok & (F.col("des_capa") == "lt"), F.col("fec_proceso_fin"))).alias("staged_at"),
        F.min(F.when(ok & (F.col("des_capa") == "te"), F.col("fec_proceso_fin"))).alias("promoted_at"),
        F.max("fec_fin").alias("logged_at"),
    ).withColumn("run_month", F.date_format("fec_inicio", "yyyy-MM"))


def _merge_ends(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    both = new if stored is None else stored.unionByName(new)
    return both.groupBy("nom_tabla", "fec_inicio", "run_month").agg(
        F.min("staged_at").alias("staged_at"), F.min("promoted_at").alias("promoted_at"), F.max("logged_at").alias("logged_at")
    )


def stuck_runs(runs: DataFrame, limit: str = "12 hours") -> DataFrame:
    """Runs that staged a batch but hadn't brought it to history ``limit`` after they started.

    A run counts once the log itself has passed its due time.
    """
    latest = F.broadcast(runs.agg(F.max("logged_at").alias("latest")))  # one row
    due = F.col("fec_inicio") + F.expr(f"INTERVAL {limit}")
    late = F.col("promoted_at").isNull() | (F.col("promoted_at") > F.col("due_at"))
    return (
        runs.where("staged_at is not null").withColumn("due_at", due).join(latest).where(late & (F.col("due_at") < F.col("latest")))
        .select("nom_tabla", "fec_inicio", "due_at", "staged_at", "promoted_at")
    )


def stream_stuck_loads(
    spark: SparkSession,
    audit_source: str,
    runs_table: str,
    report_table: str,
    checkpoint: str,
    limit: str = "12 hours",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a report of stuck loads current while the audit log streams in, in any order.

    ``runs_table`` holds one row for each run, by month, and is the state that a restart goes on
    from.  A micro-batch changes the months of its own runs and then writes ``report_table`` anew
    from the runs, so a load is reported as soon as the log passes its due time, and withdrawn if a
    late row shows that history was reached in time.  No row is ever too late, which rules out a
    watermark.  A replayed micro-batch changes nothing: only minima and maxima are kept.
    """
    rows = spark.readStream.schema(AUDIT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(audit_source)

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_in_place(spark, runs_table, _first_ends(batch), _merge_ends, "run_month")
        overwrite_table(stuck_runs(read_table(spark, runs_table), limit), report_table)

    writer = rows.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
