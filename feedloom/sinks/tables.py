"""Writes to catalogue tables: replace staging, append to history by position."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.errors import LoadError
from feedloom.sources.text_files import plain_path, plain_path_column


def history_name(staging: str) -> str:
    """History table of a staging table: 'te' plus the staging name less its first two characters."""
    return "te" + staging[2:]


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """A catalogue table as it is now: cached file listings are refreshed first, since
    loads rewrite tables between reads."""
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
    return spark.table(table)


class RunningFigure:
    """A figure over all rows of a growing table, for which each data file is read only once.

    ``figure`` is an aggregate such as a count, and ``add`` joins the figures of two sets of rows.
    Rows that others append are counted too.  When files that were read are gone, as after an
    overwrite, the whole table is read again.
    """

    def __init__(self, figure: Column, add: Callable):
        self.figure, self.add = figure, add
        self.files: frozenset[str] = frozenset()
        self.value = None

    def of(self, spark: SparkSession, table: str):
        rows = read_table(spark, table)
        files = frozenset(map(plain_path, rows.inputFiles()))
        new = files - self.files
        if self.value is None or not self.files <= files or not self.files:
            value = rows.agg(self.figure).first()[0]
        elif new:
            # The filter is applied to the file list, so no other file is opened.
            found = rows.where(plain_path_column(F.col("_metadata.file_path")).isin(sorted(new))).agg(self.figure).first()[0]
            value = self.value if found is None else self.add(self.value, found)
        else:
            value = self.value
        self.files, self.value = files, value
        return value


def overwrite_table(df: DataFrame, table: str) -> None:
    """Create the table from ``df``, or replace its contents and schema; never appends."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    df.sparkSession.catalog.refreshTable(table)


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table, columns matched by position."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise LoadError("1.0", f"table {table} does not exist")
    target = len(read_table(spark, table).columns)
    if target != len(df.columns):
        raise LoadError("1.0", f"{table} has {target} columns, rows have {len(df.columns)}")
    df.write.insertInto(table)
    spark.catalog.refreshTable(table)


def promote_table(spark: SparkSession, staging: str, history: str | None = None) -> str:
    """Append every staging row to the history table by position; returns the history name.

    History must exist already (it is never created), and column counts are compared
    before anything is written.  Staging is left unchanged.
    """
    history = history or history_name(staging)
    if not spark.catalog.tableExists(history):
        raise LoadError("1.0", f"history table {history} does not exist")
    append_rows(read_table(spark, staging), history)
    return history


def promote_with_sql(spark: SparkSession, statement: str) -> None:
    """Promote with the caller's own ``INSERT ... SELECT`` statement instead of the positional append."""
    if not statement.lstrip().upper().startswith("INSERT"):
        raise LoadError("1.0", "a promotion statement must be an INSERT")
    spark.sql(statement)


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Overwrite only the partitions of ``table`` present in ``rows``; columns by position.

    ``insertInto`` follows the session's partition overwrite mode, so it is switched to
    dynamic for this write and restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    spark.catalog.refreshTable(table)
