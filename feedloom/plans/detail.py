"""Detail load: every detail file of a landing folder to the 24-column published record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedloom import layout
from feedloom.operators.numbering import limit_rows
from feedloom.operators.records import keep_last_lines, parse_fixed_width, publish_records
from feedloom.sources.landing import read_lines


def kept_records(
    files: DataFrame, lines: DataFrame, folder: str = layout.LANDING_FOLDER, line_cap: int | None = None
) -> DataFrame:
    """Parsed detail records, last version per key within each file.

    With ``line_cap`` only each file's first ``line_cap`` non-blank lines are considered,
    before deduplication, as a trial load does.
    """
    detail_lines = limit_rows(read_lines(files, lines, folder), line_cap)
    return parse_fixed_width(keep_last_lines(detail_lines))


def load_detail(
    files: DataFrame,
    lines: DataFrame,
    load_ts,
    folder: str = layout.LANDING_FOLDER,
    line_cap: int | None = None,
) -> DataFrame:
    """All detail files of the folder as one batch of published records.

    One plan: the line scan (folder filter pushed down), the last-per-key filter on the
    raw key (the single shuffle), the fixed-width cut of the kept lines, then one
    projection that derives the earlier office codes, period and cut-off parts and the
    batch's one load time.
    """
    return publish_records(kept_records(files, lines, folder, line_cap), load_ts)


def project_columns(
    files: DataFrame, lines: DataFrame, load_ts, folder: str = layout.LANDING_FOLDER
) -> DataFrame:
    """The 22 published data columns of the kept records, without the last two load columns."""
    return load_detail(files, lines, load_ts, folder).select(*layout.PUBLISHED_COLUMNS[:22])
