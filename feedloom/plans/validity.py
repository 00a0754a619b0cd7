"""Versions of each movement with the period in which they applied.

A movement's user fields can change from load to load.  The versions table keeps one row for each
state of them, from the load that brought it to the one that replaced it, so a report can be run
as of any load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.errors import LoadError
from feedloom.plans.current import latest_per_key, merge_in_place
from feedloom.sinks.tables import read_table

# Fields whose change makes a new version of a movement.
VERSIONED = ("CVE_DELEG_USUARIO", "CVE_SUBDEL_USUARIO", "USUARIO", "HORA_CAPTURA")
COLUMNS = (*layout.KEY_FIELDS, *VERSIONED, "valid_from", "valid_to")


def _versions(states: DataFrame) -> DataFrame:
    """Versions from one state for each key and time (``valid_from``); equal neighbours are one version."""
    order = Window.partitionBy(*layout.KEY_FIELDS).orderBy("valid_from")
    state = F.struct(*VERSIONED)
    changed = states.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(order))).where("_changed")
    return changed.withColumn("valid_to", F.lead("valid_from").over(order)).select(*COLUMNS)


def _states(rows: DataFrame) -> DataFrame:
    """The one row of each key and load that counts, as a state from that load on."""
    last = latest_per_key(rows, (*layout.KEY_FIELDS, "fecha_carga"))
    return last.select(*layout.KEY_FIELDS, *VERSIONED, F.col("fecha_carga").alias("valid_from"))


def merge_versions(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Merge published rows of one or more loads into the versions ``table`` and return its rows.

    Versions that the rows replace are closed with the load's time, new ones added, and a movement
    that a load lacks keeps its version.  Merging a load again changes nothing.  Loads must come in
    order of their times: between versions that are already known nothing can be inserted any
    more, so an earlier load that isn't known yet is refused before anything is written.
    """

    def merge(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
        new = _states(batch)
        if stored is None:
            return _versions(new)
        first = batch.agg(F.min("fecha_carga")).first()[0]
        last = read_table(spark, table).agg(F.max("valid_from")).first()[0]
        if first is not None and last is not None and first < last:
            raise LoadError("1.0", f"load {first} is earlier than {last}, the last one in {table}")
        known = stored.select(*new.columns)
        state = F.max(F.struct(*VERSIONED)).alias("_state")
        both = known.unionByName(new).groupBy(*layout.KEY_FIELDS, "valid_from").agg(state)
        return _versions(both.select(*layout.KEY_FIELDS, "_state.*", "valid_from"))

    merge_in_place(spark, table, rows, merge)
    return read_table(spark, table).select(*COLUMNS)


def as_of(versions: DataFrame, load_time: str) -> DataFrame:
    """The versions that applied right after the load of ``load_time``."""
    current = F.col("valid_to").isNull() | (F.col("valid_to") > load_time)
    return versions.where((F.col("valid_from") <= load_time) & current)
