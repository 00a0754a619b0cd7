"""Checks and profiles of landing files before and after a load.

Each is a grouped aggregation over the line table with partial aggregation, or a
projection of it; none sorts or gathers a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.functions.text import clean_value
from feedloom.session import broadcast_if_small, cut_lineage
from feedloom.operators.records import parse_fixed_width
from feedloom.sources.landing import DETAIL, CONTROL, lines_of, listed_files, non_blank, read_control_totals

# Relative standard deviation asked of distinct-count sketches: 1%, so that nearly every
# estimate lands within 3% of the exact count.
SKETCH_RSD = 0.01


def record_key(line) -> F.Column:
    """The untrimmed record key: characters 1-51 of a line."""
    return F.substring(line, 1, layout.KEY_LENGTH)


def file_load_summary(files: DataFrame, lines: DataFrame, folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Per detail file: lines, blank lines, records, distinct keys, short and long records."""
    detail = listed_files(files, folder).where(F.col("kind") == DETAIL)
    tagged = lines_of(lines, detail, folder).select(
        "file_name",
        F.char_length("line").alias("_len"),
        non_blank(F.col("line")).alias("_record"),
        record_key(F.col("line")).alias("_key"),
    )
    record = F.col("_record")
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~record).alias("blank_lines"),
        F.count_if(record).alias("records"),
        F.count_distinct(F.when(record, F.col("_key"))).alias("distinct_keys"),
        F.count_if(record & (F.col("_len") < layout.RECORD_LENGTH)).alias("short_lines"),
        F.count_if(record & (F.col("_len") > layout.RECORD_LENGTH)).alias("long_lines"),
        F.max("_len").cast("bigint").alias("max_length"),
    )


def approx_distinct_keys(detail_lines: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct record keys per detail file, from a HyperLogLog++ sketch."""
    return detail_lines.groupBy("file_name").agg(
        F.approx_count_distinct(record_key(F.col("line")), rsd).cast("double").alias("estimated_keys")
    )


def approx_profile_columns(df: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per column: exact non-null count and estimated distinct values, in one pass.

    The frame is unpivoted to (column, value) pairs inside each task and aggregated per
    column with a HyperLogLog++ sketch; partial aggregation leaves one row per column and
    task before the shuffle.
    """
    pairs = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).unpivot(
        [], df.columns, "column_name", "_value"
    )
    profiled = pairs.groupBy("column_name").agg(
        F.count("_value").cast("bigint").alias("non_null"),
        F.approx_count_distinct("_value", rsd).cast("double").alias("estimated_distinct"),
    )
    # Every column gets a row, an empty frame's included: one literal row per column name.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return F.broadcast(names).join(profiled, "column_name", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0).cast("bigint")).alias("non_null"),
        F.coalesce("estimated_distinct", F.lit(0.0)).alias("estimated_distinct"),
    )


def _date_reason(text) -> F.Column:
    return ~F.coalesce(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def validate_detail_lines(detail_lines: DataFrame) -> DataFrame:
    """Lines that break the layout, each with every broken rule, in a fixed order.

    Rules: 'short' and 'long' (not 71 characters), 'period' (characters 11-16 not a
    yyyyMM period with month 01-12), 'movement_date' and 'capture_date' (characters
    26-35 and 38-47 not a real yyyy-MM-dd date), 'non_ascii' (a character above U+007F
    among the first 71).
    """
    line = F.col("line")
    length = F.char_length(line)
    checks = [
        ("short", length < layout.RECORD_LENGTH),
        ("long", length > layout.RECORD_LENGTH),
        ("period", ~F.substring(line, 11, 6).rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")),
        ("movement_date", _date_reason(F.substring(line, 26, 10))),
        ("capture_date", _date_reason(F.substring(line, 38, 10))),
        ("non_ascii", F.substring(line, 1, layout.RECORD_LENGTH).rlike(r"[^\x00-\x7F]")),
    ]
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in checks]))
    return detail_lines.select("file_name", "line_no", "line", reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )


def _fingerprint(file_lines: DataFrame) -> DataFrame:
    """Per file: line count and two order-sensitive content sums (position and text hashed).

    Sums are exact decimals, so they never overflow and do not depend on line order.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.char_length("line")).cast("decimal(20,0)")
    return file_lines.groupBy("file_path", "file_name", "modified_at").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )


def redelivered_files(files: DataFrame, lines: DataFrame, folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """Detail files whose content repeats an earlier delivered file (by modified time, then name).

    Files are grouped by a content fingerprint (line count and two sums of per-line hashes
    that bind each text to its position); every candidate is then confirmed line by line
    against the earliest file of its group, so the answer is exact.
    """
    detail = listed_files(files, folder).where(F.col("kind") == DETAIL)
    prints = _fingerprint(lines_of(lines, detail, folder, extra=("modified_at",)))
    group = Window.partitionBy("lines", "_h1", "_h2").orderBy("modified_at", "file_name")
    ranked = prints.withColumn("_rank", F.row_number().over(group)).withColumn(
        "_first", F.first("file_path").over(group)
    ).withColumn("original_file", F.first("file_name").over(group))
    # At most one row per file: materialised once, so the fingerprint pass over the lines
    # runs once however many times the candidates are used below.
    candidates = cut_lineage(
        ranked.where(F.col("_rank") > 1).select("file_path", "file_name", "original_file", "lines", F.col("_first"))
    )
    # Confirm: every line of the candidate equals the original's line at the same position.
    # Only lines of candidates and of their originals are read for this.
    pairs = broadcast_if_small(candidates.select("file_path", "_first"))
    originals = broadcast_if_small(candidates.select(F.col("_first").alias("file_path")).distinct())
    mine = lines.select("file_path", "line_no", F.col("line").alias("_mine"))
    theirs = lines.join(originals, "file_path", "left_semi").select(
        F.col("file_path").alias("_first"), "line_no", F.col("line").alias("_theirs")
    )
    compared = (
        mine.join(pairs, "file_path")
        .join(theirs, ["_first", "line_no"], "left")
        .groupBy("file_path")
        .agg(F.count_if(~F.coalesce(F.col("_mine") == F.col("_theirs"), F.lit(False))).alias("_diff"))
    )
    return candidates.join(compared, "file_path").where(F.col("_diff") == 0).select(
        "file_name", "original_file", "lines"
    )


def _stem(name, prefix: str) -> F.Column:
    """The name less a leading ``prefix`` and less the extension after its last '.'."""
    base = F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    return F.when(base.startswith(prefix), F.substr(base, F.lit(len(prefix) + 1))).otherwise(base)


def reconcile_control_totals(
    files: DataFrame,
    lines: DataFrame,
    folder: str = layout.LANDING_FOLDER,
    control_prefix: str = "RESUMEN",
    detail_prefix: str = layout.DETAIL_PREFIX,
) -> DataFrame:
    """Each control file's declared count against the non-blank lines of its paired detail file."""
    routed = listed_files(files, folder)
    control = routed.where(
        (F.col("kind") == CONTROL) & F.col("file_name").startswith(control_prefix + "_")
    ).select("file_name", _stem(F.col("file_name"), control_prefix).alias("_stem"))
    detail = routed.where(F.col("kind") == DETAIL).select(
        "file_path", F.col("file_name").alias("detail_file"), _stem(F.col("file_name"), detail_prefix).alias("_stem")
    )
    pair = detail.groupBy("_stem").agg(F.min("detail_file").alias("detail_file"))
    pair = pair.join(detail.select("detail_file", "file_path"), "detail_file")
    counts = (
        lines.where(F.col("file_path").startswith(folder) & non_blank(F.col("line")))
        .join(broadcast_if_small(pair.select("file_path")), "file_path")
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("loaded_lines"))
    )
    declared = read_control_totals(files, lines, folder)
    digits = F.replace(F.col("declared_rows"), F.lit(","), F.lit(""))
    declared_count = F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))
    out = (
        control.join(declared, "file_name", "left")
        .join(pair, "_stem", "left")
        .join(counts, "file_path", "left")
        .withColumn("loaded_lines", F.when(F.col("detail_file").isNotNull(), F.coalesce("loaded_lines", F.lit(0))))
        .withColumn("declared_count", declared_count)
    )
    status = (
        F.when(F.col("detail_file").isNull(), F.lit("no_detail"))
        .when(F.col("declared_count").isNull(), F.lit("no_count"))
        .when(F.col("declared_count") == F.col("loaded_lines"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select(
        "file_name", "declared_rows", "declared_count", "detail_file", F.col("loaded_lines").cast("bigint"),
        status.alias("status"),
    )


def latest_across_files(files: DataFrame, lines: DataFrame, folder: str = layout.LANDING_FOLDER) -> DataFrame:
    """The latest delivered record of each trimmed movement key across all detail files.

    Latest means the file with the latest modified time (then the greater name), and
    within it the highest line number.  Like ``keep_last`` this is a group limit that
    runs before the shuffle as well as after it, so hot keys stay cheap.
    """
    detail = listed_files(files, folder).where(F.col("kind") == DETAIL)
    found = lines_of(lines, detail, folder, extra=("modified_at",)).where(non_blank(F.col("line")))
    record = F.substring(F.col("line"), 1, layout.RECORD_LENGTH)
    # Trimmed key fields, padded to their width again, make one short text that sorts in little memory.
    key = [
        F.rpad(F.coalesce(clean_value(F.substring(record, f.start, f.length)), F.lit("")), f.length, " ")
        for f in layout.DETAIL_LAYOUT
        if f.name in layout.KEY_FIELDS
    ]
    slim = found.select(
        "file_name", "line_no", "modified_at", F.concat(*key).alias("_key"),
        F.substring(record, layout.KEY_LENGTH + 1, layout.RECORD_LENGTH - layout.KEY_LENGTH).alias("_rest"),
    )
    order = Window.partitionBy("_key").orderBy(
        F.col("modified_at").desc(), F.col("file_name").desc(), F.col("line_no").desc()
    )
    kept = slim.withColumn("_rank", F.row_number().over(order)).where("_rank = 1")
    parsed = parse_fixed_width(kept.select("file_name", "line_no", F.concat("_key", "_rest").alias("line")))
    return parsed.select("file_name", "line_no", *[clean_value(F.col(c)).alias(c) for c in layout.DETAIL_FIELDS])


def office_crosswalk_coverage(published: DataFrame) -> DataFrame:
    """Published rows per office pair, and whether the crosswalk gave them earlier codes.

    A review aid for the crosswalk: pairs that arrive, how many rows they carry, and which
    earlier pair they were published under.
    """
    changed = (F.col("CVE_DELEGACION_ANT") != F.col("CVE_DELEGACION")) | (
        F.col("CVE_SUBDELEGACION_ANT") != F.col("CVE_SUBDELEGACION")
    )
    return published.groupBy(
        "CVE_DELEGACION", "CVE_SUBDELEGACION", "CVE_DELEGACION_ANT", "CVE_SUBDELEGACION_ANT"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("CVE_PATRON").alias("employers"),
    ).withColumn("remapped", F.coalesce(changed, F.lit(False)))


def repeated_lines(detail_lines: DataFrame) -> DataFrame:
    """Non-blank lines repeated exactly within a detail file: copies and first and last position.

    Exact repeats are dropped by the last-record-per-key filter anyway; this report shows
    how much of a delivery they make up.
    """
    return (
        detail_lines.groupBy("file_name", "line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .where(F.col("copies") > 1)
    )
