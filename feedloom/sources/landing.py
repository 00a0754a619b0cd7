"""The landing area as tables: which files a load sees, their kind, and their lines.

A landing area is described by two frames:

* ``files``: one row per file (``file_path``, ``file_name``, ``folder``, ``size_bytes``,
  ``modified_at``), small: it grows with the number of files, not their size;
* ``lines``: one row per physical line (``file_path``, ``line_no``, ``line``), the big one.

``feedloom.sources.text_files`` builds both frames from a real folder of text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.errors import LoadError
from feedloom.session import broadcast_if_small, spread

DETAIL = "detail"
CONTROL = "control"


def is_listed(name: Column, extensions=layout.TEXT_EXTENSIONS) -> Column:
    """A name a load picks up: a text extension (case-sensitive) and not hidden by '_' or '.'."""
    has_ext = F.lit(False)
    for ext in extensions:
        has_ext = has_ext | name.endswith(ext)
    return has_ext & ~name.startswith("_") & ~name.startswith(".")


def kind_of(name: Column, detail_prefix: str = layout.DETAIL_PREFIX) -> Column:
    """'detail' when the text before the first '_' equals the prefix exactly, else 'control'."""
    return F.when(F.split_part(name, F.lit("_"), F.lit(1)) == detail_prefix, F.lit(DETAIL)).otherwise(
        F.lit(CONTROL)
    )


def listed_files(files: DataFrame, folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Files directly in ``folder`` (no subfolders) that a load picks up, with their kind."""
    return files.where((F.col("folder") == folder) & is_listed(F.col("file_name"))).withColumn(
        "kind", kind_of(F.col("file_name"))
    )


def file_manifest(files: DataFrame, folder: str = layout.LANDING_FOLDER, check: bool = True) -> DataFrame:
    """The folder's text files with sizes and times; zero-byte files included.

    With ``check`` the folder must list at least one file, else the load fails with code 3.2.
    """
    manifest = listed_files(files, folder).select("file_name", "size_bytes", "modified_at")
    if check and manifest.isEmpty():
        raise LoadError("3.2", f"no compatible file in {folder}")
    return manifest


def route_files(files: DataFrame, folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Each listed file with its kind, 'detail' or 'control'."""
    return listed_files(files, folder).select("file_name", "kind")


def cutoff_parts(name: Column) -> tuple[Column, Column]:
    """Cut-off year and month: characters 1-4 and 5-6 of the second '_' token, unvalidated."""
    token = F.split_part(name, F.lit("_"), F.lit(2))
    return F.substring(token, 1, 4), F.substring(token, 5, 2)


def cutoff_from_name(files: DataFrame, folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Cut-off year and month of every detail file, taken from its name."""
    detail = listed_files(files, folder).where(F.col("kind") == DETAIL)
    year, month = cutoff_parts(F.col("file_name"))
    return detail.select("file_name", year.alias("ANIO_CORTE"), month.alias("MES_CORTE"))


def lines_of(
    lines: DataFrame, chosen_files: DataFrame, folder: str = layout.LANDING_FOLDER, extra=()
) -> DataFrame:
    """Lines of the chosen files, tagged with ``file_name`` (and any ``extra`` file columns).

    The folder prefix reaches the Parquet scan as a pushed filter; the file list is a small
    side, broadcast after a size check, so the big line table is not shuffled for the join.
    """
    side = broadcast_if_small(chosen_files.select("file_path", "file_name", *extra))
    scanned = spread(lines.where(F.col("file_path").startswith(folder)), "file_path", "line_no")
    return scanned.join(side, "file_path")


# Most file paths pushed to a scan as a literal IN list; longer lists become a semi-join.
PUSHED_PATHS_LIMIT = 10_000


def lines_of_few_files(lines: DataFrame, chosen_files: DataFrame, limit: int = PUSHED_PATHS_LIMIT) -> DataFrame:
    """Lines of a handful of files, with the file list pushed to the Parquet scan.

    Up to ``limit`` paths are given to the scan as an IN filter, so row groups of other
    files are skipped by their path statistics and a control-file read does not scan the
    whole line table.  A longer list is applied as a semi-join instead (broadcast when its
    size allows).
    """
    paths = [r["file_path"] for r in chosen_files.select("file_path").limit(limit + 1).collect()]
    if len(paths) <= limit:
        return lines.where(F.col("file_path").isin(paths))
    return lines.join(broadcast_if_small(chosen_files.select("file_path")), "file_path", "left_semi")


def non_blank(line: Column) -> Column:
    """A line that is not empty once outer spaces (U+0020 only) are removed."""
    return F.trim(line) != ""


def read_lines(files: DataFrame, lines: DataFrame, folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Non-blank lines of every detail file: file name, physical line number, text unchanged."""
    detail = listed_files(files, folder).where(F.col("kind") == DETAIL)
    return (
        lines_of(lines, detail, folder)
        .where(non_blank(F.col("line")))
        .select("file_name", "line_no", "line")
    )


def read_control_totals(
    files: DataFrame,
    lines: DataFrame,
    folder: str = layout.LANDING_FOLDER,
    label: str = layout.CONTROL_COUNT_LABEL,
    line_no: int = layout.CONTROL_COUNT_LINE,
) -> DataFrame:
    """Declared record count of every control file: physical line 4 less its label, trimmed.

    Only line 4 of the control files is read (file list and line number pushed to the
    scan); files with fewer lines, zero-byte files included, keep a row with ''.
    """
    control = listed_files(files, folder).where(F.col("kind") == CONTROL).select("file_path", "file_name")
    fourth = lines_of_few_files(lines, control).where(F.col("line_no") == line_no).select(
        "file_path", F.trim(F.replace(F.col("line"), F.lit(label), F.lit(""))).alias("declared_rows")
    )
    return control.join(fourth, "file_path", "left").select(
        "file_name", F.coalesce(F.col("declared_rows"), F.lit("")).alias("declared_rows")
    )
