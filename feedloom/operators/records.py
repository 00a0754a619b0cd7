"""Detail records: cut lines into fields, keep the last record per key, derive columns.

All operators are DataFrame -> DataFrame and built from native expressions, so they fuse
into whole-stage generated code; the only shuffle in a detail load is the one of the
last-record filter (``keep_last_lines``, or ``keep_last`` on parsed records).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.functions.text import clean_value
from feedloom.sources.landing import cutoff_parts


def parse_fixed_width(
    lines: DataFrame, fields=layout.DETAIL_LAYOUT, line_col: str = "line", keep=("file_name", "line_no")
) -> DataFrame:
    """Cut each line into positional fields, counted in characters.

    A short line gives partial or empty strings, never null; characters past the layout
    are ignored; nothing is trimmed or rejected.  The line is first cut to the layout's
    width, once, so fields of very long lines are sliced from a short string (a character
    substring must count characters from the start of its input); the raw text never
    reaches a shuffle.
    """
    width = max(f.start + f.length - 1 for f in fields)
    lines = lines.withColumn("_record", F.substring(F.col(line_col), 1, width))
    record = F.col("_record")
    return lines.select(*keep, *[F.substring(record, f.start, f.length).alias(f.name) for f in fields])


def group_max(records: DataFrame, keys=layout.KEY_FIELDS, file_col: str = "file_name") -> DataFrame:
    """Highest line number of each record key within each file (keys compared exactly)."""
    return records.groupBy(file_col, *keys).agg(F.max("line_no").alias("max_line_no"))


def join_back(records: DataFrame, maxima: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Records whose line number is their key's maximum, joined on file and line number."""
    ends = maxima.select(F.col(file_col), F.col("max_line_no").alias("line_no"))
    return records.join(ends, [file_col, "line_no"], "inner").select(*records.columns)


def keep_last(records: DataFrame, keys=layout.KEY_FIELDS, file_col: str = "file_name") -> DataFrame:
    """The whole record with the highest line number for each key within each file.

    Keys are compared exactly as cut, so padding and case count.  Spark plans the
    ``row_number() = 1`` filter as a group limit that runs before and after the shuffle:
    each map task forwards at most one row per key, so a key repeated on a third of all
    lines costs no more shuffle than any other.
    """
    order = Window.partitionBy(*keys, file_col).orderBy(F.col("line_no").desc())
    return records.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def keep_last_lines(
    lines: DataFrame,
    key_length: int = layout.KEY_LENGTH,
    width: int = layout.RECORD_LENGTH,
    file_col: str = "file_name",
) -> DataFrame:
    """The last line of each record key within each file, before any parsing.

    Same rows as ``keep_last(parse_fixed_width(lines))``, cheaper at scale: the shuffle
    carries the key (characters 1-51) and the rest of the record as two strings instead of
    thirteen fields, and the sort compares one string whose leading bytes are the
    employer.  Lines are cut to the record width, so long junk tails never travel.
    """
    record = F.substring(F.col("line"), 1, width)
    slim = lines.select(
        file_col,
        "line_no",
        F.substring(record, 1, key_length).alias("_key"),
        F.substring(record, key_length + 1, width - key_length).alias("_rest"),
    )
    order = Window.partitionBy("_key", file_col).orderBy(F.col("line_no").desc())
    kept = slim.withColumn("_rank", F.row_number().over(order)).where("_rank = 1")
    return kept.select(file_col, "line_no", F.concat("_key", "_rest").alias("line"))


def _office_pair(delegation: Column, subdelegation: Column, rules=layout.OFFICE_CROSSWALK):
    earlier_del = None
    earlier_sub = None
    for rule in rules:
        hit = (delegation == rule.delegation) & subdelegation.isin(*rule.subdelegations)
        earlier_del = (F.when(hit, rule.earlier_delegation) if earlier_del is None
                       else earlier_del.when(hit, rule.earlier_delegation))
        if rule.earlier_subdelegation is not None:
            earlier_sub = (F.when(hit, rule.earlier_subdelegation) if earlier_sub is None
                           else earlier_sub.when(hit, rule.earlier_subdelegation))
    earlier_del = delegation if earlier_del is None else earlier_del.otherwise(delegation)
    earlier_sub = subdelegation if earlier_sub is None else earlier_sub.otherwise(subdelegation)
    return earlier_del, earlier_sub


def with_earlier_offices(records: DataFrame, rules=layout.OFFICE_CROSSWALK) -> DataFrame:
    """Add the four ``_ANT`` columns from the record's office pair by the crosswalk.

    Codes are compared exactly, untrimmed; unmatched pairs pass through.  The user's
    ``_ANT`` columns repeat the record's, as the published history has always held them.
    """
    d, s = _office_pair(F.col("CVE_DELEGACION"), F.col("CVE_SUBDELEGACION"), rules)
    return (
        records.withColumn("CVE_DELEGACION_ANT", d)
        .withColumn("CVE_SUBDELEGACION_ANT", s)
        .withColumn("CVE_DELEG_USUARIO_ANT", F.col("CVE_DELEGACION_ANT"))
        .withColumn("CVE_SUBDEL_USUARIO_ANT", F.col("CVE_SUBDELEGACION_ANT"))
    )


def remap_codes(records: DataFrame, rules=layout.OFFICE_CROSSWALK) -> DataFrame:
    """Earlier office codes of each parsed line."""
    return with_earlier_offices(records, rules).select(
        "file_name", "line_no", "CVE_DELEGACION", "CVE_SUBDELEGACION", "CVE_DELEGACION_ANT",
        "CVE_SUBDELEGACION_ANT", "CVE_DELEG_USUARIO_ANT", "CVE_SUBDEL_USUARIO_ANT",
    )


def period_parts(period: Column) -> tuple[Column, Column]:
    """Year and month text of a period, after removing its outer spaces; never validated."""
    p = F.trim(period)
    return F.substring(p, 1, 4), F.substring(p, 5, 2)


def split_period(records: DataFrame) -> DataFrame:
    """Year and month of each record's period."""
    year, month = period_parts(F.col("PERIODO"))
    return records.select("file_name", "line_no", year.alias("ANIO_PERIODO"), month.alias("MES_PERIODO"))


def load_time_text(load_ts) -> str:
    """A batch load time written ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    if isinstance(load_ts, str):
        load_ts = dt.datetime.fromisoformat(load_ts)
    return load_ts.strftime(layout.LOAD_TIME_FORMAT)


def stamp_load_time(records: DataFrame, load_ts, keep=("file_name", "line_no")) -> DataFrame:
    """Stamp every record with the batch's one load time, in the three load-time columns."""
    text = F.lit(load_time_text(load_ts))
    return records.select(*keep, *[text.alias(c) for c in layout.LOAD_TIME_COLUMNS])


def cast_columns(records: DataFrame) -> DataFrame:
    """Line number as text and as int, and the period as int, never failing on bad text.

    The period is read only when, outer white space aside, it is an optional sign and ASCII
    digits; anything else (inner spaces, letters, other digits, overflow) gives null.
    """
    period = F.regexp_extract(F.col("PERIODO"), r"^\s*([+-]?[0-9]+)\s*$", 1)
    return records.select(
        "file_name",
        "line_no",
        F.col("line_no").cast("string").alias("NUM_REG_TXT"),
        F.col("line_no").cast("string").try_cast("int").alias("NUM_REG_INT"),
        F.when(period != "", period.try_cast("int")).alias("PERIODO_INT"),
    )


def publish_records(kept: DataFrame, load_ts, columns=layout.PUBLISHED_COLUMNS) -> DataFrame:
    """Kept records to the published record: derived columns, fixed order, clean values.

    Derivations use untrimmed codes; only at the end does every value lose its outer
    characters U+0000 to U+0020 and become null when empty.
    """
    d, s = _office_pair(F.col("CVE_DELEGACION"), F.col("CVE_SUBDELEGACION"))
    year, month = period_parts(F.col("PERIODO"))
    cut_year, cut_month = cutoff_parts(F.col("file_name"))
    stamp = F.lit(load_time_text(load_ts))
    derived = {
        "CVE_DELEGACION_ANT": d,
        "CVE_SUBDELEGACION_ANT": s,
        "CVE_DELEG_USUARIO_ANT": d,
        "CVE_SUBDEL_USUARIO_ANT": s,
        "ANIO_PERIODO": year,
        "MES_PERIODO": month,
        "ANIO_CORTE": cut_year,
        "MES_CORTE": cut_month,
        "FEC_CARGA": stamp,
        "fecha_carga": stamp,
        "fecha_proceso": stamp,
    }
    return kept.select(*[clean_value(derived.get(c, F.col(c))).alias(c) for c in columns])
