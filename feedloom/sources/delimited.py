"""Delimited text with a header: staging exports read back as string columns.

Exports arrive either as files (read with Spark's CSV source) or as a line table
(``export_path``, ``line_no``, ``line``) where each ``export_path`` is one file whose
line 1 is its header.  Both give the same frame: columns named and ordered by the
header, values kept as strings with their outer spaces, empty fields null, quoted fields
free to hold the delimiter, short lines padded with nulls and extra fields dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.errors import LoadError

READ_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_delimited_files(spark: SparkSession, path: str, sep: str = "|", header: bool = True) -> DataFrame:
    """Delimited files as string columns; with ``header`` the first line of every file names them."""
    return spark.read.options(sep=sep, header=str(header).lower(), inferSchema="false", **READ_OPTIONS).csv(path)


def header_names(lines: DataFrame, sep: str = "|", path_col: str = "export_path") -> list[str]:
    """Column names from the header lines (line 1 of each file); all files must agree."""
    headers = lines.where(F.col("line_no") == 1).select("line").distinct().limit(2).collect()
    if not headers:
        raise LoadError("2.2", "no header line found")
    if len(headers) > 1:
        raise LoadError("2.2", "export files disagree on their header")
    return headers[0]["line"].split(sep)


def parse_delimited_lines(
    lines: DataFrame, names, sep: str = "|", keep=(), header: bool = True
) -> DataFrame:
    """Split each data line into string columns ``names``, by the CSV rules of the file reader.

    Without ``header``, line 1 of a file is data too.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    options = {"sep": sep, **READ_OPTIONS}
    data = lines.where(F.col("line_no") != 1) if header else lines
    parsed = data.select(*keep, F.from_csv(F.col("line"), schema, options).alias("_r"))
    return parsed.select(*keep, *[F.col("_r")[n].alias(n) for n in names])


def read_delimited(lines: DataFrame, sep: str = "|", header: bool = True) -> DataFrame:
    """Every data line of a table of export lines, columns named by the files' header.

    Without ``header`` every line is data, columns are named ``_c0``, ``_c1`` and so on, and there are
    as many as the widest first line of a file has fields; lines of white space give no row.
    """
    if not header:
        written = lines.where(F.col("line").rlike(r"[^\x00-\x20]"))
        fields = F.size(F.split(F.regexp_replace("line", '"[^"]*"', ""), rf"\Q{sep}\E", -1))
        width = lines.where("line_no = 1").agg(F.max(fields)).first()[0] or 1
        return parse_delimited_lines(written, [f"_c{i}" for i in range(width)], sep, header=False)
    return parse_delimited_lines(lines, header_names(lines, sep), sep)


def read_staged(lines: DataFrame, folder: str, sep: str = "|") -> DataFrame:
    """One export folder's part files, as the staging loader receives them."""
    return read_delimited(lines.where(F.col("export_path").startswith(folder)), sep)
