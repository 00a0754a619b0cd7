"""Near-duplicate documents by HyperMinHash registers over word shingles.

Every document becomes a row of registers.  A register keeps the smallest value of one hash
function over the document's shingles in 16 bits: the number of leading zeros and ten
mantissa bits.  Groups of registers (bands) propose documents to compare, the share of equal
registers, less what chance collisions add, estimates their similarity, and full shingle
sets confirm the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.groups import cells, connected_components, shared_buckets, star_edges
from feedloom.llm.words import mix, runs, slices, split_words
from feedloom.session import cut_lineage

SHINGLE_WORDS = 5
# Chance that two documents just similar enough share no band.
MISSED = 2e-6
# Registers of a document, if bands of any length find enough with so few.
REGISTERS = 176
# Chance that the registers of different minima agree: their exponents do in about a third
# of all cases, and their ten mantissa bits then in one of 1,024.
COLLISION = 1 / 3 / 1024
# Documents, and shingles in them, that one block of a group may hold.
BLOCK_DOCS, BLOCK_SHINGLES = 500, 1 << 20
_EDGES = "high long, low long"


def band_shape(percent: int) -> tuple[int, int]:
    """Bands, and registers in each: the longest bands that miss few pairs at this similarity."""
    share = min(max(percent, 1), 99) / 100
    for length in range(8, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-(share**length)))
        if bands * length <= REGISTERS:
            break
    return bands, length


def shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text in a batch.

    A text of fewer than ``SHINGLE_WORDS`` words has its whole word sequence as its only
    shingle; a text without words, or null, has none.
    """
    words = split_words(batch.column("text"), lower=True)
    hashes = runs(words.hashes, SHINGLE_WORDS)
    for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if high - low >= SHINGLE_WORDS:
            yield np.unique(hashes[low : high - SHINGLE_WORDS + 1])
        else:
            yield runs(words.hashes[low:high], max(1, int(high - low)))


def registers(shingles: np.ndarray, count: int) -> np.ndarray:
    """Compressed minimum of each of ``count`` hash functions over a set of shingles."""
    order = np.arange(1, count + 1, dtype=np.uint64)[:, None]
    multiply, add = mix(order) | np.uint64(1), mix(order << np.uint64(20))
    least = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024]
        np.minimum(least, (part * multiply + add).min(1), out=least)
    # A double holds the place of the leading one in its exponent, then the mantissa.
    return (least.astype(np.float64).view(np.uint64) >> np.uint64(42)).astype(np.uint16)


def _sign(bands: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, marks, rows, keys = [], [], [], []
            for shingles in shingle_sets(batch):
                row = registers(shingles, bands * length) if len(shingles) else np.zeros(bands * length, np.uint16)
                sizes.append(len(shingles))
                marks.append([int(mix(shingles ^ np.uint64(c)).sum(dtype=np.uint64).view(np.int64)) for c in (1, 2)])
                rows.append(row.tobytes())
                keys.append(row)
            parts = np.array(keys).reshape(-1, bands, length).astype(np.uint64)
            key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
            for k in range(length):
                key = mix(key * np.uint64(65537) + parts[:, :, k])
            one, two = np.array(marks, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(one), pa.array(two),
                    pa.array(rows, pa.binary()), pa.array(list(key.view(np.int64)), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "one", "two", "registers", "bands"],
            )

    return run


def signatures(docs: DataFrame, bands: int, length: int) -> DataFrame:
    """Size, set fingerprint, registers and keys of the bands of each document's shingle set."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _sign(bands, length), "doc_id long, n_shingles long, one long, two long, registers binary, bands array<long>"
    )


def estimated_similarity(equal: np.ndarray | float) -> np.ndarray | float:
    """Jaccard similarity from the share of equal registers, less chance collisions."""
    return (equal - COLLISION) / (1 - COLLISION)


def _edges(found: list) -> pa.RecordBatch:
    high, low = (np.concatenate([x[i] for x in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["high", "low"])


def _likely(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for cell in batch.column("rows"):
                rows = cell.values
                ids = rows.field("id").to_numpy()
                marks = np.frombuffer(b"".join(rows.field("registers").to_pylist()), np.uint16).reshape(len(ids), -1)
                equal = np.zeros((len(ids), len(ids)), np.uint16)
                for column in marks.T:
                    equal += column[:, None] == column
                found.append(star_edges(ids, estimated_similarity(equal / marks.shape[1]) >= least))
            yield _edges(found)

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = pa.array([x.tobytes() for x in shingle_sets(batch)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("cluster"), batch.column("blocks"), sets],
            ["id", "cluster", "blocks", "shingles"],
        )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Exact size of the intersection of every two sets."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (at, at + width))
        held = np.zeros((len(sets), width), np.float32)
        held[row[low:high], column[low:high] - at] = 1
        common += held @ held.T
    return common


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for cell in batch.column("rows"):
                rows = cell.values
                sets = [np.frombuffer(x, np.uint64) for x in rows.field("shingles").to_pylist()]
                common, size = common_counts(sets), np.array([len(x) for x in sets])
                linked = 100 * common >= percent * (size[:, None] + size - common)
                found.append(star_edges(rows.field("id").to_numpy(), linked))
            yield _edges(found)

    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent alike.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored.  Returns one row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable
    over links, itself included) and ``kept`` (whether that is its own).  Null and empty
    texts, and texts without words, have no shingles and link with nothing.  An empty table
    gives an empty result.

    Documents with the same set are one class from the start, and only its smallest id is
    compared.  Classes that share a band and look alike by their registers form clusters,
    inside which full sets decide.  Both comparisons run on bounded cells and pass on a
    spanning forest, not all pairs.
    """
    bands, length = band_shape(percent)
    signed = cut_lineage(signatures(docs, bands, length))
    full = signed.where("n_shingles > 0")
    classes = full.groupBy("one", "two", "n_shingles").agg(F.min("doc_id").alias("id"))
    heads = classes.select("id").join(full, F.col("id") == F.col("doc_id")).select("id", "registers", "bands", "n_shingles")
    heads = cut_lineage(heads)
    buckets = shared_buckets(heads.select(F.explode("bands").alias("bucket"), "id"))
    spread = 4.5 * math.sqrt(percent / 100 * (1 - percent / 100) / (bands * length))
    compared = cells(buckets.join(heads.select("id", "registers"), "id"), "bucket", F.ceil(F.col("n") / BLOCK_DOCS), "registers")
    clusters = connected_components(compared.mapInArrow(_likely(percent / 100 - spread), _EDGES))
    clusters = clusters.withColumnRenamed("component", "cluster").join(heads.select("id", "n_shingles"), "id")
    sizes = clusters.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = clusters.select("id", "cluster").join(sizes, "cluster")
    texts = members.join(docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")), "id")
    sets = texts.select("id", "cluster", "blocks", "text").mapInArrow(_sets, "id long, cluster long, blocks long, shingles binary")
    links = cells(sets, "cluster", F.col("blocks"), "shingles").mapInArrow(_confirmed(percent), _EDGES)
    linked = classes.join(connected_components(links), "id", "left").select(
        "one", "two", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    result = full.select("doc_id", "one", "two", "n_shingles").join(linked, ["one", "two", "n_shingles"])
    result = result.select("doc_id", "n_shingles", "component_id").union(
        signed.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
    )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
