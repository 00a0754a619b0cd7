"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learnt on a sample turn vectors into balanced binary codes.  Each code is cut into
short segments; vectors that agree in one segment are compared by the Hamming distance of
their codes, and those close enough form clusters.  Inside a cluster the original vectors
decide, pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.groups import cells, connected_components, shared_buckets, star_edges
from feedloom.session import cut_lineage

# Vectors that the rotations are learnt on, at most.
SAMPLE_VECTORS = 10_000
ITERATIONS = 20
# Chance that a pair just similar enough shares a segment; closer pairs nearly always do.
TABLE_RECALL = 0.98
# Segments get shorter, and more vectors share one, rather than needing more tables than this.
MOST_TABLES = 128
# Bits of a code that comparisons use; more would hardly tell pairs apart better.
CODE_BITS = 1024
BLOCK_VECTORS = 500


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Projection whose signs quantise centred vectors with little loss (columns are bits)."""
    bits = min(sample.shape[1], 256)
    _, _, axes = np.linalg.svd(np.cov(sample, rowvar=False).reshape(sample.shape[1], -1))
    axes = axes[:bits].T
    flat = sample @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))
    for _ in range(ITERATIONS):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return axes @ turn


def bits_apart(centred: np.ndarray, cosine: float) -> float:
    """Share of bits in which a pair with this cosine differs once its vectors are centred.

    Centring keeps the distance of a pair but shortens its vectors where all have a direction in
    common, so their angle widens.  The length counted with is one that few vectors fall below.
    """
    length = np.quantile(np.linalg.norm(centred, axis=1), 0.05)
    return math.acos(max(0.0, 1 - (1 - cosine) / max(length**2, 1e-12))) / math.pi


def table_shape(vectors: int, bits: int, apart: float) -> tuple[int, int]:
    """Bits in a segment, so that few vectors share one, and tables for ``TABLE_RECALL``."""
    width = min(bits, max(12, math.ceil(math.log2(max(vectors, 1) / 16))))
    while True:
        tables = math.ceil(math.log(1 - TABLE_RECALL) / math.log1p(-min((1 - apart) ** width, 1 - 1e-9)))
        if tables <= MOST_TABLES or width == 1:
            return width, tables
        width -= 1


def _encode(centre: np.ndarray, turns: list[np.ndarray], width: int, tables: int):
    weights = 1 << np.arange(width, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _units(batch.column("vector")) - centre
            codes, keys = [], []
            for turn in turns:
                bits = unit @ turn >= 0
                codes.append(np.packbits(bits, axis=1))
                for at in range(0, bits.shape[1] - width + 1, width):
                    if len(keys) < tables:
                        keys.append((bits[:, at : at + width] @ weights) + (len(keys) << 40))
            codes = np.concatenate(codes, axis=1)[:, : CODE_BITS // 8]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array([x.tobytes() for x in codes], pa.binary()),
                    pa.array(list(np.array(keys, np.int64).T), pa.list_(pa.int64())),
                ],
                ["id", "code", "buckets"],
            )

    return run


def _units(column: pa.Array) -> np.ndarray:
    """Rows of a list column, scaled to length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # keeps squares in range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _close(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for cell in batch.column("rows"):
                ids = cell.values.field("id").to_numpy()
                codes = np.frombuffer(b"".join(cell.values.field("code").to_pylist()), np.uint8).reshape(len(ids), -1)
                apart = np.zeros((len(ids), len(ids)), np.uint16)
                for column in codes.T:
                    apart += np.bitwise_count(column[:, None] ^ column)
                a, b = star_edges(ids, apart <= bits)
                high.append(a)
                low.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(high)), pa.array(np.concatenate(low))], ["high", "low"])

    return run


def _link(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, cell in zip(batch.column("i").to_pylist(), batch.column("j").to_pylist(), batch.column("rows"), strict=True):
                rows = cell.values
                ids, own, copies = (rows.field(x).to_numpy() for x in ("id", "own", "copies"))
                unit = _units(rows.field("vector"))
                linked = unit @ unit.T >= cosine
                np.fill_diagonal(linked, False)
                # Each block meets itself in several cells; one of them counts its links.
                counts = {b for b in (i, j) if i == j or (i, j) == (min(b, not b), max(b, not b))}
                apart = own[:, None] != own
                apart[np.isin(own, list(counts))] |= True
                high, low = star_edges(ids, linked)
                root = dict(zip(high.tolist(), low.tolist(), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array([root.get(x, x) for x in ids.tolist()], pa.int64()), pa.array((linked & apart) @ copies)],
                    ["id", "low", "links"],
                )

    return run


def _likely_clusters(classes: DataFrame, total: int, length: int, cosine: float) -> DataFrame:
    """Clusters (id, component) of vectors of one length whose codes are close."""
    sample = _units(_sampled(classes, total))
    centre = sample.mean(0)
    bits = min(length, 256)
    apart = bits_apart(sample - centre, cosine)
    width, tables = table_shape(total, bits, apart)
    turns = [learn_rotation(sample - centre, seed) for seed in range(math.ceil(tables / (bits // width)))]
    coded = cut_lineage(
        classes.select("id", "vector").mapInArrow(
            _encode(centre, turns, width, tables), "id long, code binary, buckets array<long>"
        )
    )
    size = min(bits * len(turns), CODE_BITS)
    farthest = math.ceil(size * apart + 4 * math.sqrt(size * apart * (1 - apart)))
    buckets = shared_buckets(coded.select(F.explode("buckets").alias("bucket"), "id"))
    near = cells(buckets.join(coded.select("id", "code"), "id"), "bucket", F.ceil(F.col("n") / BLOCK_VECTORS), "code")
    return connected_components(near.mapInArrow(_close(farthest), "high long, low long"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group what links connect.

    Takes ``vec_id`` (unique) and ``embedding``; other columns are ignored.  Returns one row per
    vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable, itself included) and ``kept`` (whether that is its own).  Vectors that
    are null, empty or zero, or hold a null, NaN or infinite component, link with nothing; others
    link with vectors of their own length.

    Equal vectors are compared once and counted as often as they occur.  The rotations for a
    length come from at most ``SAMPLE_VECTORS`` of its vectors; every vector is indexed.  No pair is written out:
    cells of bounded size return link counts and a spanning forest.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = cut_lineage(
        rows.where(sound).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    # A length with few vectors is one cluster: comparing all of them takes a single cell.
    lengths = classes.groupBy(F.size("vector").alias("n")).count().where(F.col("count") > BLOCK_VECTORS).orderBy("n").collect()
    few = classes.where(~F.size("vector").isin([r["n"] for r in lengths]))
    clusters = few.select("id", F.min("id").over(Window.partitionBy(F.size("vector"))).alias("component"))
    for r in lengths:
        same = classes.where(F.size("vector") == r["n"])
        clusters = clusters.union(_likely_clusters(same, r["count"], r["n"], cosine))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks"))
    members = clusters.join(sizes, "component").join(classes, "id")
    linked = cut_lineage(
        cells(members, "component", F.col("blocks"), "copies", "vector").mapInArrow(_link(cosine), "id long, low long, links long")
    )
    groups = connected_components(linked.where("id > low").select(F.col("id").alias("high"), "low"))
    result = (
        classes.join(linked.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    found = rows.where(sound).join(result, "vector").select("vec_id", "n_links", "component_id")
    unsound = rows.where(~sound).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(unsound).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _sampled(classes: DataFrame, total: int) -> pa.Array:
    """Vectors with the smallest hashes of their ids."""
    picked = classes if total <= SAMPLE_VECTORS else classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS)
    return picked.select("vector").toArrow().column("vector").combine_chunks()


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table in ``folder``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
