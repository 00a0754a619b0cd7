"""Frames declared by a type dictionary: ordered column names to legacy type names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Legacy type names and the Spark types they declare (names compared case-insensitively).
TYPE_NAMES: dict[str, T.DataType] = {
    "varchar": T.StringType(),
    "varchar2": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "dob": T.DoubleType(),
    "bool": T.BooleanType(),
}


def schema_of(columns: dict[str, str]) -> T.StructType:
    """An all-nullable schema in the dictionary's order; unknown type names are rejected."""
    fields = []
    for name, type_name in columns.items():
        spark_type = TYPE_NAMES.get(type_name.strip().lower())
        if spark_type is None:
            raise ValueError(f"unknown type {type_name!r} for column {name!r}")
        fields.append(T.StructField(name, spark_type, True))
    return T.StructType(fields)


def typed_frame(spark: SparkSession, columns: dict[str, str], rows=None) -> DataFrame:
    """An empty frame of the declared schema, or one holding ``rows`` (small literal rows)."""
    return spark.createDataFrame(list(rows or []), schema_of(columns))
