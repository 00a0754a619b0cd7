"""Jobs over the published history and the staging exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import comparison, employers, history, profiling, relational
from feedloom.session import new_work_path
from feedloom.sinks.delimited import write_delimited as write_folder
from feedloom.sources import delimited
from feedloom.sources.tables import read_table, register_tables

EXPORT_FOLDER = "/data/export/lt_movtos/00000/"


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """History appended to itself by position, duplicates kept."""
    h = read_table(spark, folder, "history_published")
    return relational.union_all(h, h)


def count_table(spark: SparkSession, folder: str, table: str = "history_published") -> DataFrame:
    """Row count of a named table."""
    return relational.count_rows(read_table(spark, folder, table), table)


def profile_frame(spark: SparkSession, folder: str, table: str = "landing_lines") -> DataFrame:
    """Row count, column count and schema of a table."""
    return relational.profile_frame(read_table(spark, folder, table))


def rename_positional(spark: SparkSession, folder: str, names=("ruta", "num_linea")) -> DataFrame:
    """Landing lines with columns renamed by position."""
    return relational.rename_positional(read_table(spark, folder, "landing_lines"), names)


def history_reload_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """History records loaded more than once."""
    return history.history_reload_duplicates(read_table(spark, folder, "history_published"))


def history_counts_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """History counts per cut-off month and earlier office."""
    return history.history_counts_by_cutoff(read_table(spark, folder, "history_published"))


def busiest_employers(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The employers with the most history rows in each cut-off month."""
    return employers.busiest_employers(read_table(spark, folder, "history_published"), top)


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null counts and estimated distinct values of every history column."""
    return profiling.approx_profile_columns(read_table(spark, folder, "history_published"))


def read_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every export file's data lines as string columns named by the header."""
    return delimited.read_delimited(read_table(spark, folder, "export_lines"))


def read_headerless(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Every line of the export files, their first lines included, as columns named by position."""
    return delimited.read_delimited(read_table(spark, folder, "export_lines"), sep, header=False)


def file_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows staged, appended and declared for each load time, to spot partial or repeated loads."""
    names = ("publish_audit", "history_published", "totals_published")
    return history.load_time_counts(*(read_table(spark, folder, n) for n in names))


def export_round_trip_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Exported rows that differ from the staging rows they were written from, and in which columns."""
    return comparison.export_differences(*(read_table(spark, folder, n) for n in ("export_lines", "export_staging")))


def read_staged(spark: SparkSession, folder: str, export_folder: str = EXPORT_FOLDER) -> DataFrame:
    """One export folder as the staging loader receives it."""
    return delimited.read_staged(read_table(spark, folder, "export_lines"), export_folder)


def write_delimited(
    spark: SparkSession, folder: str, out_folder: str | None = None, single_file: bool = False
) -> DataFrame:
    """History written as pipe-delimited text with headers, then read back."""
    out = out_folder or new_work_path(spark, "export")
    write_folder(read_table(spark, folder, "history_published"), out, single_file=single_file)
    return delimited.read_delimited_files(spark, out)


def sql_query(spark: SparkSession, folder: str, statement: str, tables=("load_audit",), args=None) -> DataFrame:
    """A caller's SELECT over the named tables of ``folder``, registered under their names."""
    if not statement.lstrip().upper().startswith(("SELECT", "WITH")):
        raise ValueError("only SELECT statements are run")
    register_tables(spark, folder, tables)
    return spark.sql(statement, args=args)
