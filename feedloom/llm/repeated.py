"""Removal of word passages that an earlier document already holds.

This is a relative Lempel-Ziv parse: each document is written as factors, stretches of words
copied from earlier documents.  The corpus is indexed by reference blocks whose bounds the text
itself picks: of all ten-word runs in a window, the one with the smallest hash is a mark, and a
block reaches from one mark to the end of the next.  So copies have the same blocks, wherever
they stand.  A factor runs on greedily for as long as the next block follows in the same
source.  Factors as long as a window are repeated as a whole.  A factor's ends, and copies too short
to hold a block, are checked window by window, by a hash of all words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.llm.words import SLICE_BYTES, Words, inside, mix, owners, powers, runs, slices, split_words
from feedloom.session import broadcast_if_small, cut_lineage

WINDOW_WORDS = 50
MARK_WORDS = 10
COMMON = 1000
_FACTOR = "start long, length long, source long, source_start long"


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``width`` neighbouring values."""
    have = 1
    while have < width and len(values):
        step = min(have, width - have)
        values, have = best(values[: max(len(values) - step, 0)], values[step:]), have + step
    return values


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and text of each window inside one text, and the hash of its mark."""
    mark = min(MARK_WORDS, size)
    low = _sliding(runs(words.hashes, mark), size - mark + 1, np.minimum)
    starts = np.flatnonzero(inside(words.bounds, size))
    return starts, owners(words.bounds)[starts], low[starts]


def _blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, length, text and hash of each reference block."""
    mark = min(MARK_WORDS, size)
    width, values = size - mark + 1, runs(words.hashes, mark)
    starts, text, low = _windows(words, size)
    # A run of words is a mark if it is the lowest in any window that holds it.
    lowest = np.zeros(len(values) + width - 1, np.uint64)
    lowest[starts + width - 1] = low
    marks = np.flatnonzero((_sliding(lowest, width, np.maximum) == values) & (values > 0))
    text = owners(words.bounds)[marks]
    same = text[:-1] == text[1:]
    start, end, text = marks[:-1][same], marks[1:][same] + mark, text[:-1][same]
    up, down = powers(len(words.hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[:-1], dtype=np.uint64)])
    hashes = mix((sums[end] - sums[start]) * down[start] ^ (end - start).astype(np.uint64))
    return start - words.bounds[text], end - start, text, hashes


def _tagged(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One hash for a value and the text it belongs to."""
    return mix(values ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _index(size: int, marks: bool = False):
    """Reference blocks of each text, or its marks only, which have no place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, ids = split_words(batch.column("text")), batch.column("doc_id").to_numpy()
            if marks:
                _, text, hashes = _windows(words, size)
                new = np.ones(len(hashes), bool)  # neighbours mostly share a mark
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                text, hashes = text[new], hashes[new]
                start = length = np.zeros(len(text), np.int64)
            else:
                start, length, text, hashes = _blocks(words, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids[text]), pa.array(start), pa.array(length)], ["hash", "doc_id", "start", "length"]
            )

    return run


_INDEX = "hash long, doc_id long, start long, length long"


def _joined(size: int):
    """Greedy parse: known blocks that follow one another in the same source make one factor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("found")
            text = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
            start, length, source, at = (column.flatten().field(x).to_numpy() for x in ("start", "length", "source", "source_start"))
            order = np.lexsort((start, text))
            text, start, source, at, end = (x[order] for x in (text, start, source, at, start + length))
            begins = np.ones(len(text), bool)
            begins[1:] = (np.diff(text) != 0) | (np.diff(source) != 0) | (np.diff(at - start) != 0) | (start[1:] > end[:-1])
            first = np.flatnonzero(begins)
            length = end[np.append(first[1:], len(text)) - 1] - start[first]
            first, length = first[length >= size], length[length >= size]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[first])), *map(pa.array, (start[first], length, source[first], at[first]))],
                ["doc_id", "start", "length", "source", "source_start"],
            )

    return run


def _factors(docs: DataFrame, size: int) -> DataFrame:
    places = docs.mapInArrow(_index(size), _INDEX).groupBy("hash").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n")
    )
    known = cut_lineage(
        places.where("first.doc_id < last").select(
            "hash", F.col("first.doc_id").alias("source"), F.col("first.start").alias("source_start"), "n"
        )
    )
    # Blocks in more than one of COMMON documents are few, and find their copies without a shuffle,
    # which would bring all copies of a block to one task.
    common = F.col("n") > docs.count() / COMMON
    source = F.struct("source", "source_start")
    often = broadcast_if_small(known.where(common).select("hash", source.alias("often")))
    seldom = known.where(~common).select(F.col("hash").alias("key"), source.alias("seldom"))
    copies = docs.mapInArrow(_index(size), _INDEX).join(often, "hash", "left")
    # What is found already is spread by its place.
    key = F.when(F.col("often").isNull(), F.col("hash")).otherwise(F.xxhash64("doc_id", "start"))
    placed = copies.withColumn("key", key).join(seldom, "key", "left").withColumn("from", F.coalesce("often", "seldom"))
    copied = placed.where("from.source < doc_id").select("doc_id", F.struct("start", "length", "from.*").alias("copy"))
    return copied.groupBy("doc_id").agg(F.collect_list("copy").alias("found")).mapInArrow(_joined(size), f"doc_id long, {_FACTOR}")


def passage_factors(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Factors of at least ``window`` words: where each passage of a document was copied from.

    Takes ``doc_id`` and ``text``.  Returns ``doc_id``, ``start`` and ``length`` of the factor in words, and its ``source``:
    the document with the smallest id that holds its first block, and the factor's first word there.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _factors(docs, window)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts, which are shuffled twice."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = [None if x is None else x.encode() for x in batch.column("text").to_pylist()]
        packed = pa.array([x if x is None else codec.compress(x, asbytes=True) for x in texts], pa.binary())
        sizes = pa.array([len(x or b"") for x in texts], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), packed, sizes, batch.column("carried")], ["doc_id", "packed", "size", "carried"]
        )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore ``text``, a slice of bounded size at a time."""
    codec = pa.Codec("zstd")
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        piece = np.cumsum(sizes) // SLICE_BYTES
        for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(piece)) + 1):
            if len(rows):
                part = batch.slice(rows[0], len(rows))
                texts = [
                    x if x is None else codec.decompress(x, int(n), asbytes=True).decode()
                    for x, n in zip(part.column("packed").to_pylist(), sizes[rows], strict=True)
                ]
                yield part.append_column("text", pa.array(texts, pa.string()))


def _listed(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Sorted tagged hashes of a column that lists hashes for each text."""
    column = batch.column(name)
    counts = column.value_lengths().fill_null(0).to_numpy()
    return np.sort(_tagged(column.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(counts)), counts)))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _window_hashes(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    return runs(words.hashes, size)[starts]


def _open_windows(batch: pa.RecordBatch, words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and texts of windows that factors leave open, and how many factors begin or end at each word.

    Windows whose mark is in no other document can't be repeated and aren't open.
    """
    factors = batch.column("factors")
    text = np.repeat(np.arange(len(factors)), factors.value_lengths().fill_null(0).to_numpy())
    start, length = (factors.flatten().field(x).to_numpy() for x in ("start", "length"))
    start = start + words.bounds[text]
    held, cover = np.zeros((2, len(words.hashes) + 1), np.int64)
    np.add.at(held, start, 1)
    np.add.at(held, start + length - size + 1, -1)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + length, -1)
    starts, text, mark = _windows(words, size)
    left = np.cumsum(held)[starts] == 0
    starts, text, mark = starts[left], text[left], mark[left]
    shared = ~_among(_tagged(mark, text), _listed(batch, "marks"))
    return starts[shared], text[shared], cover


def _candidates(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            words = split_words(batch.column("text"))
            starts, text, _ = _open_windows(batch, words, size)
            hashes, ids = _window_hashes(words, starts, size), batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids[text])], ["hash", "doc_id"])

    return run


def _parsed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            words = split_words(batch.column("text"))
            starts, text, cover = _open_windows(batch, words, size)
            known = starts[~_among(_tagged(_window_hashes(words, starts, size), text), _listed(batch, "firsts"))]
            np.add.at(cover, known, 1)
            np.add.at(cover, known + size, -1)
            yield _without(batch, words, np.cumsum(cover[:-1]) > 0)

    return run


def _without(batch: pa.RecordBatch, words: Words, gone: np.ndarray) -> pa.RecordBatch:
    """Cut the marked words out of each text, with the white space around them."""
    raw, kept, digests, removed = words.data.tobytes(), [], [], []
    texts = batch.column("text")
    for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        cut = gone[low:high]
        removed.append(int(cut.sum()))
        if not removed[-1]:
            text = texts[i].as_py()
            kept.append(text)
            digests.append(hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest())
            continue
        edge = np.flatnonzero(np.diff(np.concatenate([[True], cut, [True]]).astype(np.int8)))
        parts = [raw[words.starts[low + a] : words.ends[low + b - 1]] for a, b in edge.reshape(-1, 2)]
        kept.append(b"\n".join(parts).decode())
        digests.append(hashlib.sha256(b" ".join(b" ".join(parts).split())).hexdigest())
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"), pa.array(words.counts()), pa.array(removed, pa.int64()),
            pa.array(digests, pa.string()), pa.array(kept, pa.string()), batch.column("carried"),
        ],
        ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text", "carried"],
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word inside a ``window``-word passage that an earlier document holds.

    Takes ``doc_id`` (unique) and ``text``; of the other columns those in ``carry`` are returned
    unchanged, in a struct ``carried``, and the rest is ignored.  Earlier means a smaller
    ``doc_id``, and passages are looked up in the texts as given, not in what is left of them.

    Returns per document ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words,
    joined by single spaces) and ``kept_text``: the text with its white space where nothing
    goes, and a newline for each cut.  A null text has no words and stays null; a passage
    repeated only inside one document stays.

    The first document of each hash is a minimum that Spark takes before it shuffles.  Each document is
    told the factors it consists of, and which of its own marks and windows no other document has before it.
    """
    carried = F.struct(F.lit(None).cast("int").alias("_"), *carry).alias("carried")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), carried)
    packing = StructType.fromDDL("doc_id long, packed binary, size long").add(docs.schema["carried"])
    packed = docs.mapInArrow(_pack, packing)
    texts = docs.drop("carried")
    marks = texts.mapInArrow(_index(window, marks=True), _INDEX).groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    factor = StructType.fromDDL(_FACTOR)
    marks = marks.where("doc_id = last").select("doc_id", "hash", F.lit(None).cast(factor).alias("factor"))
    factors = _factors(texts, window).select("doc_id", F.lit(None).cast("long"), F.struct(*factor.names))
    lists = (F.collect_list("hash").alias("marks"), F.collect_list("factor").alias("factors"))
    known = cut_lineage(marks.union(factors).groupBy("doc_id").agg(*lists))
    windows = packed.drop("carried").join(known, "doc_id", "left").mapInArrow(_candidates(window), "hash long, doc_id long")
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    firsts = cut_lineage(firsts.groupBy("doc_id").agg(F.collect_list("hash").alias("firsts")))
    told = packed.join(known, "doc_id", "left").join(firsts, "doc_id", "left")
    result = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return told.mapInArrow(_parsed(window), result.add(docs.schema["carried"]))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of the ``documents`` table in ``folder``."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept_text", "carried")
