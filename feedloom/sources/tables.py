"""Warehouse tables kept as Parquet, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str, names) -> None:
    """Expose tables of ``folder`` to SQL as temporary views under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
