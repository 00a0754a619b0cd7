"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every executor.  File manifests and
# catalogues sit far below it; anything larger is joined by shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It comes from the session's ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a load never invents a machine-local folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext handle (remote sessions)
            path = None
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder."""
    return f"{work_dir(spark)}/feedloom/{name}-{uuid.uuid4().hex}"


@contextmanager
def work_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Write ``df`` to a new folder under the work folder, lend it as a table, then delete it.

    For rows that are read several times while a result is prepared.  Nothing that is returned
    may still read them.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return the cut frame."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``limit`` rows.

    Counting stops early: only ``limit + 1`` rows are ever read.  Beyond the limit the frame
    is returned unchanged and the join shuffles both sides instead.
    """
    small = df.limit(limit + 1).count() <= limit
    return F.broadcast(df) if small else df


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Use every core even when the input arrives in fewer pieces than there are cores.

    A table stored as one large Parquet row group scans as a single task.  When the scan
    has fewer partitions than the cluster's default parallelism, rows are hash-spread on
    ``cols`` (deterministic, so a retried task gets the same rows).  Inputs that already
    scan in many pieces, as any large table does, are returned unchanged and cost no
    shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        pieces = df.rdd.getNumPartitions()
    except Exception:  # remote sessions expose no partition count: leave the plan as is
        return df
    if pieces >= cores:
        return df
    return df.repartition(cores, *cols)
