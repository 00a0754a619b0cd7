"""Relational tables over JDBC, such as an audit log kept outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(
    df: DataFrame, url: str, table: str, properties: dict | None = None, partitions: int | None = None
) -> None:
    """Insert rows by column name into an existing relational table; never replaces rows.

    Spark names every column in its INSERT statements, so the table may declare its
    columns in another order.  ``partitions`` caps the concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.jdbc(url, table, mode="append", properties=properties or {})
