"""Comparisons that trace how records changed: corrections between deliveries, export differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.functions.text import clean_value
from feedloom.operators.numbering import BLOCK_LINES
from feedloom.operators.records import parse_fixed_width
from feedloom.sources.delimited import header_names, parse_delimited_lines
from feedloom.sources.landing import DETAIL, lines_of, listed_files, non_blank

# Fields outside the record key: who captured a record, and when.
CAPTURE_FIELDS = layout.DETAIL_FIELDS[9:]


def _changed(before: str, after: str) -> Column:
    """Both records exist and differ; null equals null."""
    return F.col(before).isNotNull() & ~F.col(before).eqNullSafe(F.col(after))


def movement_corrections(
    files: DataFrame, lines: DataFrame, folder: str = layout.LANDING_FOLDER, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Records whose capture fields differ from the previous record of the same trimmed key.

    Records of a key follow one another by their file's modified time, then its name, then line
    number.  Each row has the record's place and key, ``correction_no`` (from 1 for each key),
    ``changed_fields``, and the user and time before and after.

    A key may fill much of a delivery, so records are compared inside blocks of at most
    ``block_lines`` lines; only one row for each key and block goes into the key's own order.
    """
    detail = listed_files(files, folder).where(F.col("kind") == DETAIL)
    found = lines_of(lines, detail, folder, extra=("modified_at",)).where(non_blank(F.col("line")))
    parsed = parse_fixed_width(found, keep=("file_name", "line_no", "modified_at"))
    keys = [f for f in layout.DETAIL_LAYOUT if f.name in layout.KEY_FIELDS]
    records = parsed.select(
        "file_name", "line_no", "modified_at", F.floor(F.col("line_no") / block_lines).alias("block"),
        F.concat(*(F.rpad(F.coalesce(clean_value(F.col(f.name)), F.lit("")), f.length, " ") for f in keys)).alias("key"),
        F.struct(*(clean_value(F.col(c)).alias(c) for c in CAPTURE_FIELDS)).alias("now"),
    )
    group = ["key", "file_name", "block"]
    inside = Window.partitionBy(*group).orderBy("line_no")
    records = records.withColumn("previous", F.lag("now").over(inside))
    blocks = records.groupBy(*group).agg(
        F.max("modified_at").alias("modified_at"),
        F.min_by("now", "line_no").alias("first"),
        F.max_by("now", "line_no").alias("last"),
        F.count_if(_changed("previous", "now")).alias("changes"),
    )
    order = Window.partitionBy("key").orderBy("modified_at", "file_name", "block")
    blocks = blocks.withColumn("before", F.lag("last").over(order))
    blocks = blocks.withColumn("changes", F.col("changes") + _changed("before", "first").cast("int"))
    earlier = F.sum("changes").over(order.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("earlier", F.coalesce(earlier, F.lit(0))).where("changes > 0")
    changed = (
        records.drop("modified_at")
        .join(blocks.select(*group, "before", "earlier"), group)
        .withColumn("previous", F.coalesce("previous", "before"))
        .where(_changed("previous", "now"))
        .withColumn("correction_no", F.col("earlier") + F.row_number().over(inside))
    )
    differing = [F.when(~F.col("previous")[c].eqNullSafe(F.col("now")[c]), c) for c in CAPTURE_FIELDS]
    return changed.select(
        "file_name", "line_no",
        *(clean_value(F.substring("key", f.start, f.length)).alias(f.name) for f in keys),
        F.col("correction_no").cast("bigint"),
        F.array_compact(F.array(*differing)).alias("changed_fields"),
        F.col("previous.USUARIO").alias("previous_user"),
        F.col("previous.HORA_CAPTURA").alias("previous_time"),
        "now.USUARIO", "now.HORA_CAPTURA",
    )


def export_differences(
    lines: DataFrame, staged: DataFrame, columns=layout.PUBLISHED_COLUMNS, keys=layout.KEY_FIELDS
) -> DataFrame:
    """Rows of export files that differ from the staged rows behind them, by folder and record key.

    ``staged`` has the same columns plus ``export_folder``; its empty values count as null.  Equal
    rows cancel one for one.  For the rest, each key has the rows left on each side and the
    columns whose values, counted with repeats, aren't the same on both.
    """
    folder = F.regexp_extract("export_path", "^(?s:.*)/", 0).alias("export_folder")
    exported = parse_delimited_lines(lines, header_names(lines), keep=("export_path",))
    sides = staged.select("export_folder", *(F.nullif(F.col(c), F.lit("")).alias(c) for c in columns), F.lit(1).alias("side"))
    sides = sides.unionByName(exported.select(folder, *columns, F.lit(-1).alias("side")))
    left = sides.groupBy("export_folder", *columns).agg(F.sum("side").alias("n")).where("n != 0")
    # One row for each different value of each column; equal values cancel again.
    values = F.array(*(F.struct(F.lit(i).alias("at"), F.col(c).alias("value")) for i, c in enumerate(columns)))
    group = ["export_folder", *keys]
    cells = left.select(*group, "n", F.explode(values).alias("cell")).select(*group, "n", "cell.*")
    by_value = cells.groupBy(*group, "at", "value").agg(
        F.sum("n").alias("n"), F.sum(F.greatest("n", F.lit(0))).alias("staged"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("exported")
    )
    by_column = by_value.groupBy(*group, "at").agg(
        F.max(F.col("n") != 0).alias("differs"), F.sum("staged").alias("staged"), F.sum("exported").alias("exported")
    )
    names = F.array(*map(F.lit, columns))
    return by_column.groupBy(*group).agg(
        F.max("staged").alias("staged_rows"),
        F.max("exported").alias("exported_rows"),
        F.transform(F.array_sort(F.collect_set(F.when(F.col("differs"), F.col("at")))), lambda i: names[i]).alias("differing_columns"),
    )
