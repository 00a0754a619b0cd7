"""Exact nearest neighbours among 64-bit binary codes by multi-index hashing.

A code is cut into four segments of 16 bits.  If two codes differ in at most 4r + 3 bits, one
of their segments differs in at most r.  The search looks up every segment within radius
0, 1, 2 and so on, checks whole codes, and a query ends once its k nearest lie within what
the radii so far must have found.  As soon as a query has k codes, the farthest of them is its
limit: codes beyond it are dropped where they are met, and segments that could only lead to
such codes aren't looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import cut_lineage

SEGMENTS, SEGMENT_BITS = 4, 16
NEIGHBORS = 10


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        codes = []
        for vector in batch.column("vector"):
            row = vector.values.to_numpy(zero_copy_only=False)
            if len(row) not in planes:
                planes[len(row)] = np.random.default_rng(len(row)).normal(size=(64, len(row)))
            codes.append(np.packbits(planes[len(row)] @ row >= 0).view(">i8")[0])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.int64())], ["id", "code"])


def binary_codes(vectors: DataFrame) -> DataFrame:
    """64-bit code of each vector: the sides of 64 fixed random planes that it lies on.

    Takes ``vec_id`` and ``embedding``, returns ``id`` and ``code``.  Vectors that are null or empty, or
    hold a null, NaN or infinite component, have no code and are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & (F.size("vector") > 0)).mapInArrow(_signs, "id long, code long")


def _segments(code: Column) -> Column:
    """The segments of a code, each tagged with its place."""
    mask = (1 << SEGMENT_BITS) - 1
    return F.array(
        *(
            F.shiftrightunsigned(code, i * SEGMENT_BITS).bitwiseAND(F.lit(mask)) + F.lit(i << SEGMENT_BITS)
            for i in range(SEGMENTS)
        )
    )


def _flips(radius: int) -> Column:
    """Every way to flip ``radius`` bits of a segment."""
    return F.array(*(F.lit(x) for x in range(1 << SEGMENT_BITS) if x.bit_count() == radius))


def _look_up(active: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Codes within each query's limit that have a segment ``radius`` bits away from the query's."""
    probes = active.select("query", "limit", F.posexplode(_segments(F.col("query"))).alias("place", "own"))
    # A code that neither smaller radii nor the places before this one find differs in at least so many bits.
    probes = probes.where(F.col("place") + radius * SEGMENTS <= F.col("limit"))
    flipped = F.transform(_flips(radius), lambda x: F.col("own").bitwiseXOR(x))
    probes = probes.select("query", "limit", F.explode(flipped).alias("key"))
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
    # As part of the join, the limit keeps far codes from ever becoming rows.
    near = (probes["key"] == index["key"]) & (distance <= F.col("limit"))
    return probes.join(index, near).select("query", "code", "first", "n", distance.alias("distance"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, ties by the smaller id.

    Both tables hold ``id`` (unique) and ``code`` (long).  Returns ``query_id``, ``rank`` from 1,
    ``neighbor_id`` and ``distance``; fewer than ``k`` rows a query only if there are fewer codes.  A
    query that is among the codes finds itself too.

    Equal codes are looked up once, and of each the ``k`` smallest ids are kept, as no others
    can be among the nearest.
    """
    by_code = Window.partitionBy("code").orderBy("id")
    firsts = codes.where("code is not null").withColumn("at", F.row_number().over(by_code)).where(F.col("at") <= k)
    classes = cut_lineage(firsts.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    index = classes.select("code", F.element_at("ids", 1).alias("first"), F.size("ids").alias("n"), F.explode(_segments(F.col("code"))).alias("key"))
    index = cut_lineage(index)
    wanted = min(k, classes.agg(F.sum(F.size("ids"))).first()[0] or 0)
    active = queries.where("code is not null").select(F.col("code").alias("query")).distinct()
    active = cut_lineage(active.withColumn("limit", F.lit(SEGMENTS * SEGMENT_BITS)))
    best_first = Window.partitionBy("query").orderBy("distance", "first")
    found = done = None
    for radius in range(SEGMENT_BITS + 1):
        if not wanted or active.isEmpty():
            break
        hits = _look_up(active, index, radius)
        hits = hits if found is None else hits.union(found.join(active, "query", "left_semi"))
        ranked = hits.distinct().withColumn("at", F.row_number().over(best_first)).where(F.col("at") <= k)
        found = cut_lineage(ranked.drop("at"))
        covered = F.col("distance") < (radius + 1) * SEGMENTS
        ready = found.where(covered).groupBy("query").agg(F.sum("n").alias("n")).where(F.col("n") >= wanted).select("query")
        finished = found.join(ready, "query", "left_semi")
        done = finished if done is None else done.union(finished)
        # With ``k`` codes found, or all there are, none beyond the farthest of them is needed.
        full = found.groupBy("query").agg(F.sum("n").alias("n"), F.max("distance").alias("farthest")).where(F.col("n") >= wanted)
        active = active.join(ready, "query", "left_anti").join(full.select("query", "farthest"), "query", "left")
        active = cut_lineage(active.select("query", F.least("limit", "farthest").alias("limit")))
    if done is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, neighbor_id long, distance int")
    rows = done.join(classes, "code").select("query", "distance", F.explode("ids").alias("neighbor_id"))
    order = Window.partitionBy("query").orderBy("distance", "neighbor_id")
    rows = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    return asked.join(rows, "query").select("query_id", "rank", "neighbor_id", "distance")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest codes of every hundredth vector of ``embeddings`` in ``folder``, among all of them."""
    codes = cut_lineage(binary_codes(spark.read.parquet(f"{folder}/embeddings.parquet")))
    return nearest_codes(codes, codes.where("id % 100 = 0"))
