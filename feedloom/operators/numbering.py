"""Dense numbering without funnelling a whole file, or a whole table, through one task.

A plain ``row_number()`` over a file puts the file in one task, and over a table puts the
table in one task.  Both operators here split the work into bounded pieces: rows are
numbered inside small blocks, and each block adds the running total of the blocks before
it, which is computed over one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import broadcast_if_small, cut_lineage

# Lines per numbering block.  A block is the largest unit one task must sort, so it bounds
# the memory of the step whatever the size of a file.
BLOCK_LINES = 1 << 20


def number_lines(
    lines: DataFrame, block_lines: int = BLOCK_LINES, file_col: str = "file_name", below: int | None = None
) -> DataFrame:
    """Add ``record_no``: the rank of each row by ``line_no`` within its file, 1..N, no gaps.

    Rows are grouped into blocks of ``block_lines`` consecutive physical positions.  The
    count of each block (one row per block) gives, through a running sum, the number of
    rows before it; ``record_no`` is that offset plus the row's rank inside its block.
    The result is the same whatever the block size or partitioning.  With ``below``,
    only blocks that can hold a rank up to ``below`` are numbered at all.
    """
    block = F.floor((F.col("line_no") - 1) / F.lit(block_lines))
    tagged = lines.withColumn("_block", block)
    before = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(file_col, "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    if below is not None:
        # Usually one block per file is left: a small side, so lines of later blocks are
        # dropped before any shuffle.
        offsets = broadcast_if_small(offsets.where(F.col("_offset") < below))
    inside = Window.partitionBy(file_col, "_block").orderBy("line_no")
    return (
        tagged.join(offsets, [file_col, "_block"])
        .withColumn("record_no", F.col("_offset") + F.row_number().over(inside))
        .drop("_block", "_offset")
    )


def limit_rows(
    lines: DataFrame, n: int | None, block_lines: int = BLOCK_LINES, file_col: str = "file_name"
) -> DataFrame:
    """Each file's first ``n`` rows by ``line_no``, as a trial load takes them; ``None`` keeps all."""
    if n is None:
        return lines
    numbered = number_lines(lines, block_lines, file_col, below=n)
    return numbered.where(F.col("record_no") <= n).drop("record_no")


def enumerate_rows(df: DataFrame, order, col_name: str = "row_num") -> DataFrame:
    """Add a 1..N row number as text in the caller's order.

    The frame is range-partitioned and sorted by ``order``; each partition's row count
    (one row per partition) gives its offset, and each row adds its position inside the
    partition.  No task ever holds more than one partition.
    """
    ordered = df.orderBy(*order)
    # Partition ids and positions are only stable once written: the sorted, tagged frame
    # is checkpointed so the offsets and the rows come from the same materialised data.
    tagged = cut_lineage(
        ordered.select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    # One row per partition: small by construction.
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        col_name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("string")
    )
    return numbered.drop("_part", "_mono", "_offset", "_first")
