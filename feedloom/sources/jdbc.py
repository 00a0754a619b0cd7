"""Parallel reads of relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole relational table, split into ``partitions`` parallel range reads.

    Split bounds come from the table's own minimum and maximum of ``split_column``, asked
    of the database in one small query; rows outside any bound are still read by the first
    and last ranges, so no row is lost or read twice whatever the bounds.
    """
    properties = properties or {}
    if split_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds",
        properties=properties,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=properties,
    )
