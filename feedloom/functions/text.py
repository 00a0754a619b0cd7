"""Small text helpers shared by the record operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a published value loses at both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def strip_controls(c: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020 (spaces, tabs, newlines...)."""
    return F.trim(c, F.lit(CONTROL_AND_SPACE))


def clean_value(c: Column) -> Column:
    """A published value: outer control characters and spaces removed, empty becomes null."""
    return F.nullif(strip_controls(c), F.lit(""))
