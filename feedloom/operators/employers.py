"""Employers by cut-off month: the busiest ones exactly, and how many were active over any span.

Distinct employers come from one mergeable sketch for each month, kept in a table.  A new load is
folded into the sketches of its own months, and a span of months is the union of theirs, so
neither ever reads earlier loads again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import cut_lineage
from feedloom.sinks.tables import read_table, replace_partitions

CUTOFF = ("ANIO_CORTE", "MES_CORTE")
# Sketches of 2^14 registers are off by about 0.8%, so one in millions is off by 5%.
SKETCH_SIZE = 14


def busiest_employers(history: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` employers of each cut-off month by history rows, and their share of the month.

    Repeated rows count, ties go to the smaller employer, and a month is whatever text the rows
    hold.  Rows without an employer count for the share only.
    """
    counted = history.groupBy(*CUTOFF, "CVE_PATRON").agg(F.count(F.lit(1)).alias("records"))
    months = counted.groupBy(*CUTOFF).agg(F.sum("records").alias("all_records"))
    order = Window.partitionBy(*CUTOFF).orderBy(F.desc("records"), "CVE_PATRON")
    ranked = counted.where("CVE_PATRON is not null").withColumn("position", F.row_number().over(order))
    first = ranked.where(F.col("position") <= top).alias("a")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in CUTOFF]
    return first.join(months.alias("b"), same).select(
        *(f"a.{c}" for c in CUTOFF), "position", "CVE_PATRON", "records", (F.col("records") / F.col("all_records")).alias("share")
    )


def _month_number(year: Column, month: Column) -> Column:
    return year.try_cast("int") * 12 + month.try_cast("int") - 1


def monthly_sketches(history: DataFrame) -> DataFrame:
    """One sketch of the distinct employers of each cut-off month that is a real one."""
    real = F.col("ANIO_CORTE").rlike(r"^[0-9]{4}\z") & F.col("MES_CORTE").rlike(r"^(0[1-9]|1[0-2])\z")
    month = _month_number(F.col("ANIO_CORTE"), F.col("MES_CORTE"))
    return (
        history.where(real & F.col("CVE_PATRON").isNotNull())
        .groupBy(month.alias("month"))
        .agg(F.hll_sketch_agg("CVE_PATRON", F.lit(SKETCH_SIZE)).alias("employers"))
        .select("employers", "month")
    )


def add_to_sketches(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Fold the rows of one or more loads into the table of monthly sketches, creating it at first.

    Only the sketches of the rows' own months are read and replaced.  Adding a load again changes
    nothing, so a run that stopped is mended by running it again.
    """
    new = monthly_sketches(rows)
    if not spark.catalog.tableExists(table):
        new.coalesce(1).write.format("parquet").partitionBy("month").saveAsTable(table)
        return
    new = cut_lineage(new)
    months = [r["month"] for r in new.select("month").collect()]  # one row for each month of the load
    stored = read_table(spark, table).where(F.col("month").isin(months))
    both = stored.unionByName(new).groupBy("month").agg(F.hll_union_agg("employers").alias("employers"))
    replace_partitions(spark, cut_lineage(both.select("employers", "month")).coalesce(1), table)


def active_employers(sketches: DataFrame, span: int = 12) -> DataFrame:
    """Estimated distinct employers in the ``span`` months up to each month that has any."""
    reached = sketches.withColumn("up_to", F.explode(F.sequence(F.col("month"), F.col("month") + span - 1)))
    up_to = F.col("up_to")
    return (
        reached.join(F.broadcast(sketches.select(F.col("month").alias("up_to"))), "up_to")  # one row for each month
        .groupBy("up_to")
        .agg(F.hll_union_agg("employers").alias("employers"))
        .select(
            F.lpad(F.floor(up_to / 12).cast("string"), 4, "0").alias("ANIO_CORTE"),
            F.lpad((up_to % 12 + 1).cast("string"), 2, "0").alias("MES_CORTE"),
            F.hll_sketch_estimate("employers").cast("double").alias("estimated_employers"),
        )
    )
