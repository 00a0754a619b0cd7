"""Delimited exports: one header line per file, values quoted only when they must be."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Options that make a write read back unchanged: values keep their outer white space,
# a quote inside a value is doubled and null is an empty field.  An empty string is written
# as "" but, with an empty null marker, Spark's reader returns null for it too.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, folder: str, sep: str = "|", single_file: bool = False) -> None:
    """Replace ``folder`` with ``df`` as delimited text with a header in every file.

    Each task writes its own file in parallel; ``single_file`` funnels the rows through
    one task and is for small exports only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(sep=sep, **WRITE_OPTIONS).csv(folder)
