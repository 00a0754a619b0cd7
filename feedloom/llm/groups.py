"""Groups of any size compared in bounded pieces, and the components that links form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import cut_lineage


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Keep each distinct set of ids that shares a bucket once.

    Takes and returns (bucket, id); the result adds ``n``, the ids in the bucket.  Buckets
    with a single id go, and of several buckets with the same ids one stays, so near copies
    that share most of their buckets are compared once.  Equal sets are told by their size
    and two sums of 64-bit hashes, which Spark adds up before it shuffles.
    """
    one, two = F.xxhash64("id"), F.xxhash64("id", F.lit(1))
    sums = buckets.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(one).alias("one"), F.bit_xor(two).alias("two")
    )
    kept = sums.where("n > 1").groupBy("n", "one", "two").agg(F.min("bucket").alias("bucket"))
    return buckets.join(kept.select("bucket", "n"), "bucket")


def cells(members: DataFrame, key: str, blocks: Column, *payload: str) -> DataFrame:
    """Deal the members of each group into cells in which every pair meets.

    A group is cut into ``blocks`` blocks by a hash of the id, and a cell holds two of them
    (or the only one).  So no cell grows with the group: a larger group makes more cells.
    Returns one row per cell: its two blocks ``i`` and ``j``, and ``rows``, an array of structs of
    id, block (``own``) and ``payload``.
    """
    own = F.pmod(F.xxhash64("id", F.lit(2)), F.col("_blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("_blocks") - 1, F.lit(1)).cast("int")),
        lambda j: F.struct(F.least(F.col("_own"), j).alias("i"), F.greatest(F.col("_own"), j).alias("j")),
    )
    single = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    # A cell of a block with itself repeats what its cells with other blocks compare.
    other = F.filter(pairs, lambda c: c["i"] != c["j"])
    return (
        members.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_own", own)
        .withColumn("_cell", F.explode(F.when(F.col("_blocks") <= 1, single).otherwise(other)))
        .groupBy(key, "_cell")
        .agg(F.collect_list(F.struct("id", F.col("_own").alias("own"), *payload)).alias("rows"))
        .select("_cell.i", "_cell.j", "rows")
    )


def star_edges(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join each component of a boolean link matrix by edges to its smallest id."""
    left = np.ones(len(ids), bool)
    high, low = [], []
    for i in np.argsort(ids):
        if not left[i]:
            continue
        left[i], front = False, linked[i] & left
        while front.any():
            left &= ~front
            found = ids[front]
            high.append(found)
            low.append(np.full(len(found), ids[i]))
            front = linked[front].any(0) & left
    if not high:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(high), np.concatenate(low)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every id that has an edge: (id, component), the smallest id reachable.

    ``edges`` holds (high, low) with high > low.  Each pass hangs all larger neighbours of an
    id on its smallest one, then all smaller neighbours as well; the passes needed grow with
    the logarithm of the longest chain.  Minima are taken before the shuffle and the joins
    have one row per id on one side, so an id with very many links is no bottleneck.
    """

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    edges = cut_lineage(edges.select("high", "low").distinct())
    now = state(edges)
    while now[0]:
        both = edges.union(edges.select("low", "high")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        edges = cut_lineage(small.union(least.select("high", F.col("m").alias("low"))).distinct())
        before, now = now, state(edges)
        if now == before:
            break
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
