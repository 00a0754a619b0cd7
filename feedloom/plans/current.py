"""Current state: one latest row per movement key, merged from history and new batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.session import cut_lineage
from feedloom.sinks.tables import read_table, replace_partitions


def latest_per_key(rows: DataFrame, keys=layout.KEY_FIELDS, columns=layout.PUBLISHED_COLUMNS) -> DataFrame:
    """One row per key (null equal to null): greatest load time, then the greatest whole row.

    Whole rows compare column by column in published order, text by code point, null
    lowest.  The rank filter runs as a group limit before and after the shuffle.
    """
    order = [F.col("fecha_carga").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in columns]
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where("_rank = 1").select(*columns)


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current state after a batch: new keys inserted, existing keys replaced by later rows."""
    columns = list(layout.PUBLISHED_COLUMNS)
    return latest_per_key(current.select(*columns).unionByName(batch.select(*columns)))


# Most partitions a merge rewrites selectively; a batch touching more rewrites every partition.
TOUCHED_PARTITIONS_LIMIT = 10_000


def in_partitions(column: str, values) -> F.Column:
    present = [v for v in values if v is not None]
    test = F.col(column).isin(present) if present else F.lit(False)
    return test | F.col(column).isNull() if any(v is None for v in values) else test


def merge_in_place(
    spark: SparkSession, table: str, batch: DataFrame, merge: Callable[[DataFrame, DataFrame | None], DataFrame], partition_col: str = "PERIODO"
) -> None:
    """Replace the partitions of ``table`` that ``batch`` touches by what ``merge`` makes of both.

    ``merge(batch, stored)`` gets the stored rows of those partitions, or None when it is to make
    the first contents of a new table.  The partition column is a key column, so all rows of a key
    lie in one partition; the rest of the table is neither read nor written.  Merged rows are
    checkpointed to the shared work folder first, so the write never reads the files it replaces.
    """

    def arranged(rows: DataFrame) -> DataFrame:
        # Rebalancing gives each partition few files and splits one that is large.
        rows = rows.select(*[c for c in rows.columns if c != partition_col], partition_col)
        return rows.hint("rebalance", F.col(partition_col))

    if not spark.catalog.tableExists(table):
        arranged(merge(batch, None)).write.format("parquet").partitionBy(partition_col).saveAsTable(table)
        return
    batch = cut_lineage(batch)
    touched = [r[0] for r in batch.select(partition_col).distinct().limit(TOUCHED_PARTITIONS_LIMIT + 1).collect()]
    stored = read_table(spark, table)
    if len(touched) <= TOUCHED_PARTITIONS_LIMIT:
        stored = stored.where(in_partitions(partition_col, touched))
    replace_partitions(spark, arranged(cut_lineage(merge(batch, stored))), table)


def upsert_current(spark: SparkSession, table: str, batch: DataFrame, partition_col: str = "PERIODO") -> DataFrame:
    """Merge ``batch`` into the current-state ``table`` in place and return the new state."""
    columns = list(layout.PUBLISHED_COLUMNS)

    def merge(new: DataFrame, stored: DataFrame | None) -> DataFrame:
        return latest_per_key(new) if stored is None else merge_current(stored, new)

    merge_in_place(spark, table, batch.select(*columns), merge, partition_col)
    return read_table(spark, table).select(*columns)
