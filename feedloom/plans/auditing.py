"""Logging audit rows from a running load.

A load records one outcome per step (which table, when, which error).  ``AuditLog`` turns
outcomes into audit rows with the same operators used for whole step tables, gives them
rising ids and appends them to the audit table.  Logging never stops a load: a failure to
log is reported as a warning and the load goes on.  ``enabled=False`` switches it off.
"""

from __future__ import annotations

import datetime as dt
import logging
import operator
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.audit import AUDIT_COLUMNS, audit_failure, audit_table_load
from feedloom.operators.numbering import enumerate_rows
from feedloom.sinks.tables import RunningFigure, read_table

log = logging.getLogger(__name__)

STEP_SCHEMA = (
    "step_id bigint, run_started_at timestamp_ntz, step_started_at timestamp_ntz, "
    "step_ended_at timestamp_ntz, process_name string, table_name string, step_description string, "
    "source_name string, user_name string, error_code string, error_text string"
)


@dataclass
class RunInfo:
    """Who runs a load and when it started; shared by every step of the run."""

    process_name: str
    source_name: str = "cobranza"
    user_name: str = "etl"
    started_at: dt.datetime = field(default_factory=dt.datetime.now)


def now() -> dt.datetime:
    return dt.datetime.now()


def append_audit_rows(audit: DataFrame, rows: DataFrame, logged_at=None) -> DataFrame:
    """``rows`` ready to append to ``audit``: ``fec_fin`` set, ids following the highest one in it.

    Ids rise by one per row, in the order of the steps' start, whatever the number of tasks.
    """
    numbered = enumerate_rows(rows, ["fec_proceso_inicio", "nom_grupo"], "_row")
    return _stamped(audit.agg(F.max("audit_id")).first()[0], numbered, logged_at)


def _stamped(last_id: int | None, rows: DataFrame, logged_at=None) -> DataFrame:
    start = 0 if last_id is None else last_id
    logged = F.localtimestamp() if logged_at is None else F.lit(_ts_text(logged_at)).cast("timestamp_ntz")
    stamped = rows.select(
        (F.lit(start) + F.col("_row").cast("bigint")).alias("audit_id"),
        *[F.col(c) for c in AUDIT_COLUMNS if c != "fec_fin"],
        logged.alias("fec_fin"),
    )
    return stamped.select("audit_id", *AUDIT_COLUMNS)


def _ts_text(value) -> str:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


class AuditLog:
    """Appends audit rows for a run's steps to a catalogue table."""

    def __init__(self, spark: SparkSession, table: str | None, catalog: DataFrame, run: RunInfo, enabled: bool = True):
        self.spark = spark
        self.table = table
        self.catalog = catalog
        self.run = run
        self.enabled = enabled and table is not None
        self._step = 0
        self._last_id = RunningFigure(F.max("audit_id"), max)
        self._counts: dict[str, RunningFigure] = {}

    def row_count(self, table: str) -> int | None:
        """Rows of a whole table, or None if it can't be read."""
        count = self._counts.setdefault(table, RunningFigure(F.count(F.lit(1)), operator.add))
        try:
            return count.of(self.spark, table)
        except Exception:
            return None

    def for_run(self, started_at: dt.datetime) -> AuditLog:
        """The same log for the steps of a run that started at another time."""
        return AuditLog(self.spark, self.table, self.catalog, replace(self.run, started_at=started_at), self.enabled)

    def step(
        self,
        description: str,
        table_name: str | None,
        started_at: dt.datetime,
        error: BaseException | None = None,
        error_code: str | None = None,
        row_count: int | None = None,
    ) -> None:
        """Log one step: a table write (``table_name``) or a step without a table."""
        if not self.enabled:
            return
        self._step += 1
        code = error_code if error is not None else None
        text = str(error) if error is not None else None
        counts = {table_name: row_count} if table_name and row_count is not None else None
        try:
            outcome = self.spark.createDataFrame(
                [(self._step, self.run.started_at, started_at, now(), self.run.process_name, table_name, description,
                  self.run.source_name, self.run.user_name, code, text)],
                STEP_SCHEMA,
            )
            if table_name is None:
                rows = audit_failure(outcome, self.catalog)
            else:
                rows = audit_table_load(outcome, self.catalog, counts)
            rows = rows.drop("step_id")  # one row
            last_id = self._last_id.of(self.spark, self.table)
            _stamped(last_id, rows.withColumn("_row", F.lit(1))).write.insertInto(self.table)
        except Exception as exc:  # logging must never stop the load
            log.warning("audit row for %s not logged: %s", description, exc)


def append_audit_log(spark: SparkSession, table: str, rows: DataFrame, logged_at=None, enabled: bool = True) -> bool:
    """Append audit rows to the audit table; returns whether they were logged.

    ``enabled=False`` switches auditing off.  A failure to log is reported as a warning
    and never raised, so it cannot stop the load being audited.
    """
    if not enabled:
        return False
    try:
        append_audit_rows(read_table(spark, table), rows, logged_at).write.insertInto(table)
        return True
    except Exception as exc:  # logging must never stop the load
        log.warning("audit rows not logged to %s: %s", table, exc)
        return False
