"""Jobs over the landing tables (``landing_files``, ``landing_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom import layout
from feedloom.operators import comparison, history, numbering, profiling, records
from feedloom.plans import control, detail
from feedloom.sinks.tables import overwrite_table
from feedloom.sources import landing
from feedloom.sources.tables import read_table


def _landing(spark: SparkSession, folder: str):
    return read_table(spark, folder, "landing_files"), read_table(spark, folder, "landing_lines")


def _detail_lines(spark, folder, landing_folder):
    files, lines = _landing(spark, folder)
    return landing.read_lines(files, lines, landing_folder)


def file_manifest(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """The landing folder's text files as a load discovers them; fails with 3.2 when none."""
    return landing.file_manifest(read_table(spark, folder, "landing_files"), landing_folder)


def route_files(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Each listed landing file with its kind, detail or control."""
    return landing.route_files(read_table(spark, folder, "landing_files"), landing_folder)


def cutoff_from_name(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Cut-off year and month of every detail file, from its name."""
    return landing.cutoff_from_name(read_table(spark, folder, "landing_files"), landing_folder)


def read_lines(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Non-blank lines of every detail file with their physical positions."""
    return _detail_lines(spark, folder, landing_folder)


def number_lines(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER,
                 block_lines: int = numbering.BLOCK_LINES) -> DataFrame:
    """Each non-blank detail line's rank within its file."""
    lines = _detail_lines(spark, folder, landing_folder)
    return numbering.number_lines(lines, block_lines).select("file_name", "line_no", "record_no")


def limit_rows(spark: SparkSession, folder: str, n: int | None = 1000,
               landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Each detail file's first ``n`` non-blank lines, as a trial load takes them."""
    return numbering.limit_rows(_detail_lines(spark, folder, landing_folder), n)


def parse_fixed_width(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Every non-blank detail line cut into its 13 fields."""
    return records.parse_fixed_width(_detail_lines(spark, folder, landing_folder))


def _parsed(spark, folder, landing_folder):
    return records.parse_fixed_width(_detail_lines(spark, folder, landing_folder))


def remap_codes(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Earlier office codes of every parsed line."""
    return records.remap_codes(_parsed(spark, folder, landing_folder))


def split_period(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Year and month of every parsed line's period."""
    return records.split_period(_parsed(spark, folder, landing_folder))


def stamp_load_time(
    spark: SparkSession, folder: str, load_ts, landing_folder: str = layout.LANDING_FOLDER
) -> DataFrame:
    """The batch load time on every parsed line."""
    return records.stamp_load_time(_parsed(spark, folder, landing_folder), load_ts)


def cast_columns(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Line numbers as text and int and the period as int, per parsed line."""
    return records.cast_columns(_parsed(spark, folder, landing_folder))


def group_max(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Highest line number per record key and file."""
    return records.group_max(_parsed(spark, folder, landing_folder))


def join_back(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Parsed lines joined to their key's maximum line number."""
    parsed = _parsed(spark, folder, landing_folder)
    return records.join_back(parsed, records.group_max(parsed))


def keep_last(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Last record per key within each detail file.

    The last line per raw key is kept first and only the kept lines are cut into fields:
    the same rows as filtering parsed records, with a slimmer shuffle.
    """
    return records.parse_fixed_width(records.keep_last_lines(_detail_lines(spark, folder, landing_folder)))


def load_detail(spark: SparkSession, folder: str, load_ts, line_cap: int | None = None,
                landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """All detail files of the landing folder as one batch of published records."""
    files, lines = _landing(spark, folder)
    return detail.load_detail(files, lines, load_ts, landing_folder, line_cap)


def project_columns(
    spark: SparkSession, folder: str, load_ts, landing_folder: str = layout.LANDING_FOLDER
) -> DataFrame:
    """The 22 published data columns of a detail batch."""
    files, lines = _landing(spark, folder)
    return detail.project_columns(files, lines, load_ts, landing_folder)


def read_control_totals(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Declared record count of every control file."""
    files, lines = _landing(spark, folder)
    return landing.read_control_totals(files, lines, landing_folder)


def control_totals(spark: SparkSession, folder: str, load_ts, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Totals-table rows of every control file."""
    files, lines = _landing(spark, folder)
    return control.control_totals(files, lines, load_ts, landing_folder)


def validate_detail_lines(
    spark: SparkSession, folder: str, quarantine_table: str, landing_folder: str = layout.LANDING_FOLDER
) -> DataFrame:
    """Detail lines that break the layout, with every reason, as the new contents of the quarantine table.

    The load itself is not changed by this check.  Returns the table read back.
    """
    bad = profiling.validate_detail_lines(_detail_lines(spark, folder, landing_folder))
    overwrite_table(bad, quarantine_table)
    return spark.table(quarantine_table)


def reconcile_control_totals(
    spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER
) -> DataFrame:
    """Declared counts of control files against their paired detail files' record counts."""
    files, lines = _landing(spark, folder)
    return profiling.reconcile_control_totals(files, lines, landing_folder)


def file_load_summary(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Line, record, key and length profile of every detail file."""
    files, lines = _landing(spark, folder)
    return profiling.file_load_summary(files, lines, landing_folder)


def approx_distinct_keys(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Estimated distinct record keys of every detail file."""
    return profiling.approx_distinct_keys(_detail_lines(spark, folder, landing_folder))


def redelivered_files(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Detail files that repeat an earlier delivered file."""
    files, lines = _landing(spark, folder)
    return profiling.redelivered_files(files, lines, landing_folder)


def latest_across_files(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Latest delivered record of every trimmed movement key across the folder."""
    files, lines = _landing(spark, folder)
    return profiling.latest_across_files(files, lines, landing_folder)


def movement_corrections(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """How movement records were corrected across all delivered lines."""
    return comparison.movement_corrections(*_landing(spark, folder), landing_folder)


def late_movements(spark: SparkSession, folder: str, load_ts, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Published movements a year or more older than their file's cut-off."""
    return history.late_movements(load_detail(spark, folder, load_ts, landing_folder=landing_folder))


def office_crosswalk_coverage(
    spark: SparkSession, folder: str, load_ts, landing_folder: str = layout.LANDING_FOLDER
) -> DataFrame:
    """Rows per office pair of a detail batch and whether the crosswalk remapped them."""
    return profiling.office_crosswalk_coverage(load_detail(spark, folder, load_ts, landing_folder=landing_folder))


def repeated_lines(spark: SparkSession, folder: str, landing_folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Exactly repeated non-blank lines within each detail file."""
    return profiling.repeated_lines(_detail_lines(spark, folder, landing_folder))
