"""A whole landing folder: list, route, load details and control totals, publish, audit."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.errors import LoadError
from feedloom.operators.audit_log import pending_promotions
from feedloom.operators.records import load_time_text
from feedloom.plans.auditing import AuditLog, now
from feedloom.plans.control import control_totals
from feedloom.plans.detail import load_detail
from feedloom.plans.publish import append_totals, promote_staged, publish_batch
from feedloom.session import cut_lineage
from feedloom.sinks.tables import history_name, read_table
from feedloom.sources.landing import file_manifest
from feedloom.sources.text_files import list_files, plain_path, read_numbered_lines


@dataclass
class FolderLoad:
    """Where a folder load reads and writes."""

    staging: str
    totals: str
    audit_table: str | None = None
    folder: str = layout.LANDING_FOLDER
    line_cap: int | None = None
    encoding: str | None = None

    @property
    def history(self) -> str:
        return history_name(self.staging)


def load_landing_folder(
    spark: SparkSession, files: DataFrame, lines: DataFrame, target: FolderLoad, load_ts, audit: AuditLog
) -> DataFrame:
    """Load every listed file of the folder by its kind, as one batch.

    Detail files become one published batch (staging replaced once, history appended
    once); control files add their declared counts to the totals table.  An empty folder
    fails with code 3.2 after a failure audit row.  Returns the rows appended to history,
    read back from staging, which holds exactly this batch.
    """
    started = now()
    try:
        file_manifest(files, target.folder)
        batch = load_detail(files, lines, load_ts, target.folder, target.line_cap)
        totals = control_totals(files, lines, load_ts, target.folder)
    except Exception as exc:
        code = getattr(exc, "code", "3.1")
        audit.step("lectura de archivos de carga", None, started, exc, code)
        if isinstance(exc, LoadError):
            raise
        raise LoadError(code, f"reading {target.folder} failed: {exc}") from exc
    publish_batch(spark, batch, target.staging, audit, target.history)
    append_totals(spark, totals, target.totals, audit)
    return read_table(spark, target.staging)


def resume_load(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    target: FolderLoad,
    load_ts,
    audit: AuditLog,
    audit_rows: DataFrame,
) -> DataFrame:
    """Load the folder after a stop, so that history and totals hold every batch exactly once.

    The staged batch is known by its load time, and the tables themselves tell which steps it
    still lacks: it is appended to history if history has no row of that time, and its control
    totals are appended if the totals table has none.  The log isn't asked, so neither an old
    pending run nor a run that stopped before it could log changes what is loaded; it only
    names the run under which the missing steps are logged.  If ``load_ts`` is another batch,
    the folder is then loaded as usual.

    Returns the rows that this call appended to history.
    """
    wanted = load_time_text(load_ts)
    staged = read_table(spark, target.staging) if spark.catalog.tableExists(target.staging) else None
    first = staged.select("fecha_carga").first() if staged is not None else None
    if first is None:
        # A folder without detail records leaves nothing staged; its totals are the last it wrote.
        if not _has_none(read_table(spark, target.totals), "load_time", wanted):
            return read_table(spark, target.history).limit(0)
        return load_landing_folder(spark, files, lines, target, load_ts, audit)
    batch = first["fecha_carga"]
    stopped = _stopped_run(audit, audit_rows, target.staging, batch)
    lacking = _has_none(read_table(spark, target.history), "fecha_carga", batch)
    if lacking:
        promote_staged(spark, target.staging, stopped, target.history)
    if _has_none(read_table(spark, target.totals), "load_time", batch):
        # Files that came after a batch was loaded belong to a later one.
        then = files if batch == wanted else files.where(F.col("modified_at") <= F.lit(batch).cast("timestamp_ntz"))
        totals = control_totals(then, lines, batch, target.folder)
        if not totals.isEmpty():
            append_totals(spark, totals, target.totals, stopped)
    if batch != wanted:
        finished = cut_lineage(staged) if lacking else None
        loaded = load_landing_folder(spark, files, lines, target, load_ts, audit)
        return loaded.union(finished) if lacking else loaded
    return staged if lacking else staged.limit(0)


def _has_none(table: DataFrame, column: str, value: str) -> bool:
    return table.where(F.col(column) == value).isEmpty()


def _stopped_run(audit: AuditLog, audit_rows: DataFrame, staging: str, batch: str) -> AuditLog:
    """The log of the run that staged ``batch``, or ``audit`` when no pending run started then."""
    start = F.lit(batch).cast("timestamp_ntz")
    runs = pending_promotions(audit_rows).where((F.col("nom_tabla") == staging.split(".", 1)[-1]) & (F.col("fec_inicio") == start))
    run = runs.select("fec_inicio").first()
    return audit if run is None else audit.for_run(run["fec_inicio"])


def load_text_folder(spark: SparkSession, target: FolderLoad, load_ts, audit: AuditLog) -> DataFrame:
    """Load a real landing folder of text files, as ``load_landing_folder`` loads its tables.

    The folder's files are listed with their sizes and times (zero-byte files included)
    and their lines numbered exactly by split offsets, then the folder load runs on them.
    """
    folder = target.folder
    target = replace(target, folder=plain_path(target.folder))
    files = list_files(spark, folder, recursive=False)
    lines = read_numbered_lines(spark, folder, target.encoding, "*.[tT][xX][tT]")
    return load_landing_folder(spark, files, lines, target, load_ts, audit)
