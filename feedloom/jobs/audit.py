"""Jobs over load steps (``step_outcomes``) and the audit log (``load_audit``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import audit, audit_log, numbering, relational, timelines
from feedloom.sources.tables import read_table


def _steps(spark, folder):
    return read_table(spark, folder, "step_outcomes"), read_table(spark, folder, "error_catalog")


def table_counts(spark: SparkSession, folder: str, counted: dict[str, str] | None) -> dict[str, int]:
    """Whole-table row counts of audited tables, each counted from a table of ``folder``."""
    return {name: read_table(spark, folder, source).count() for name, source in (counted or {}).items()}


def classify_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error code, message and label of every failed step."""
    return audit.classify_errors(*_steps(spark, folder))


def audit_table_load(
    spark: SparkSession, folder: str, counted: dict[str, str] | None = None, logged_at=None
) -> DataFrame:
    """Audit rows of steps that wrote staging or history tables.

    ``counted`` maps an audited table name to the table of ``folder`` that holds its rows.
    """
    steps, catalog = _steps(spark, folder)
    return audit.audit_table_load(steps, catalog, table_counts(spark, folder, counted), logged_at)


def audit_failure(spark: SparkSession, folder: str, logged_at=None) -> DataFrame:
    """Audit rows of steps without a table."""
    return audit.audit_failure(*_steps(spark, folder), logged_at=logged_at)


def latest_table_status(spark: SparkSession, folder: str) -> DataFrame:
    """Last logged outcome of every table and layer."""
    return audit_log.latest_table_status(read_table(spark, folder, "load_audit"))


def run_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every logged run."""
    return audit_log.run_status_summary(read_table(spark, folder, "load_audit"))


def failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Logged failures per month and error class."""
    return audit_log.failure_report(read_table(spark, folder, "load_audit"))


def pending_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that staged but never reached history."""
    return audit_log.pending_promotions(read_table(spark, folder, "load_audit"))


def latest_rows(spark: SparkSession, folder: str, n: int | None = 100) -> DataFrame:
    """The newest ``n`` audit rows."""
    return relational.latest_rows(read_table(spark, folder, "load_audit"), n)


def enumerate_rows(spark: SparkSession, folder: str, order=("step_id",)) -> DataFrame:
    """Step ids with their 1-based rank in the given order, as text."""
    steps = read_table(spark, folder, "step_outcomes")
    numbered = numbering.enumerate_rows(steps.select("step_id"), [F.col(c) for c in order])
    return numbered.select("step_id", "row_num")


def overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of one table that wrote at the same time."""
    return timelines.overlapping_runs(read_table(spark, folder, "load_audit"))


def last_good_load(spark: SparkSession, folder: str) -> DataFrame:
    """The last good load before every failed step."""
    return timelines.last_good_steps(read_table(spark, folder, "load_audit"))


def load_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Stretches of time in which loads kept the warehouse busy."""
    return timelines.load_sessions(read_table(spark, folder, "load_audit"), gap)
