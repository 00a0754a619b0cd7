"""Importance resampling: draw documents whose words resemble a target collection.

Features are hashed words and word pairs.  How much more frequent a bucket is in the target
than in the corpus gives its gain; a document's weight is the mean gain of its features.
Gumbel noise from a hash of each id turns "the highest scores" into a weighted draw without
replacement that any rerun repeats.

CRC-32 is linear, so a feature's checksum is the exclusive or of what each byte adds at its
distance from the feature's end, and a constant for the length.  Both come from tables, for
all features of a batch at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.words import slices, text_bytes
from feedloom.session import broadcast_if_small, cut_lineage

BUCKETS = 10_000
LEAST_WORDS = 20
# Distances that the position table covers; longer features are folded in blocks of this many bytes.
REACH = 64

_WORD = np.ones(256, bool)
_WORD[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What byte b adds at distance d from the end, at [d * 256 + b], and checksums of d zero bytes."""
    zeros = np.array([zlib.crc32(bytes(d)) for d in range(REACH + 1)], np.uint32)
    adds = [zlib.crc32(bytes([b]) + bytes(d)) ^ int(zeros[d + 1]) for d in range(REACH) for b in range(256)]
    return np.array(adds, np.uint32), zeros


@cache
def _fold_table(power: int) -> np.ndarray:
    """What each of a checksum's four bytes becomes after REACH * 2**power further bytes."""
    if power:
        half = _fold_table(power - 1)
        return np.array([_through(half, row) for row in half])
    return _tables()[0].reshape(REACH, 256)[REACH - 1 : REACH - 5 : -1]


def _through(table: np.ndarray, x: np.ndarray) -> np.ndarray:
    return table[0][x & 255] ^ table[1][x >> 8 & 255] ^ table[2][x >> 16 & 255] ^ table[3][x >> 24]


def _fold(x: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Move checksums on by whole blocks of bytes, by the binary digits of their number."""
    for power in range(int(blocks.max(initial=0)).bit_length()):
        moved = (blocks >> power & 1).astype(bool)
        x[moved] = _through(_fold_table(power), x[moved])
    return x


def _span_sums(data: np.ndarray, starts: np.ndarray, away: np.ndarray) -> np.ndarray:
    """Joint contribution of the bytes of each span, given every byte's distance from the end.

    Spans follow one another without gaps.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    block, place = np.divmod(away, REACH)
    added = _tables()[0][place * 256 + data]
    if not block.any():
        return np.bitwise_xor.reduceat(added, starts)
    cut = place == REACH - 1
    cut[starts] = True
    pieces = np.flatnonzero(cut)
    folded = _fold(np.bitwise_xor.reduceat(added, pieces), block[pieces])
    return np.bitwise_xor.reduceat(folded, np.searchsorted(pieces, starts))


def _closed(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Add the constant of each length, which turns sums into checksums."""
    block, rest = np.divmod(lengths, REACH)
    mask = np.uint32(0xFFFFFFFF)
    return sums ^ _fold(_tables()[1][rest] ^ mask, block) ^ mask


def word_checksums(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every word and of every word pair joined by a space, and each one's text.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
    """
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    held = _WORD[data]
    at = np.flatnonzero(held)
    first = np.ones(len(at), bool)
    first[1:] = np.diff(at) > 1
    begins = np.searchsorted(at, offsets[:-1])
    first[begins[begins < len(at)]] = True
    starts, data = np.flatnonzero(first), data[at]
    text = np.searchsorted(offsets, at[starts], "right") - 1
    lengths = np.diff(starts, append=len(data))
    away = np.repeat(starts + lengths, lengths) - 1 - np.arange(len(data))
    sums = _span_sums(data, starts, away)
    # In a pair, the first word lies further from the end by a space and the second word.
    after = np.append(lengths[1:], 0)[: len(lengths)] + 1
    pair = text[:-1] == text[1:]
    space = _span_sums(np.full(len(starts), 32, np.uint8), np.arange(len(starts)), after - 1)
    ahead = _span_sums(data, starts, away + np.repeat(after, lengths)) ^ space
    pairs = _closed(ahead[:-1] ^ sums[1:], lengths[:-1] + after[:-1])
    return _closed(sums, lengths), text, pairs[pair], text[:-1][pair]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        words, _, pairs, _ = word_checksums(batch.column("text"))
        for sums in (words, pairs):
            total += np.bincount(sums % np.uint32(BUCKETS), minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> list[int]:
    """Features of all whole texts in each bucket; one number for each of BUCKETS reaches the driver."""
    found = texts.select(F.col("text").cast("string")).mapInArrow(_count, "bucket long, n long")
    counts = [0] * BUCKETS
    for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in target and corpus."""
    s, t = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    ratios = ((b + 1.0) * s / ((a + 1.0) * t) for a, b in zip(corpus, target, strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios])


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total, features, n = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64), batch.num_rows
            words, word_text, pairs, pair_text = word_checksums(batch.column("text"))
            for sums, text in ((words, word_text), (pairs, pair_text)):
                total += np.bincount(text, gains[sums % np.uint32(BUCKETS)], n)
                features += np.bincount(text, minlength=n)
            n_words = np.bincount(word_text, minlength=n)
            weight = total.astype(np.int64) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n_words, features, weight))], ["doc_id", "n_words", "n_features", "weight"]
            )

    return run


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel variable that seed and id fix."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, those like ``target`` more often.

    Takes ``doc_id`` and ``text`` of the documents and ``text`` of the target; other columns are ignored,
    and a null text has no words.  Returns one row per document: ``doc_id``, ``n_features`` (its words and
    word pairs), ``weight`` (their mean gain; 0 without any), ``score`` (weight plus noise) and
    ``rank``: 1, 2, 3... for the drawn ones from the highest score on, ties by the smaller id, and
    null for others.  Documents of fewer than ``LEAST_WORDS`` words are never drawn and don't count
    for the share.  Rows that repeat an id have equal noise; equal ones are ranked in any order.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = cut_lineage(
        weighed.withColumn("score", F.col("weight") + _noise(seed)).withColumn("able", F.col("n_words") >= LEAST_WORDS)
    )
    # Scores are whole numbers in a narrow range: the rows above each one are known from a short list,
    # and only rows of one score are put in order together.
    levels = scored.where("able").groupBy("score").count().orderBy(F.desc("score")).collect()
    wanted, above, places = percent * sum(r["count"] for r in levels) // 100, 0, []
    for r in levels:
        if above >= wanted:
            break
        places.append((r["score"], True, above))
        above += r["count"]
    offsets = scored.sparkSession.createDataFrame(places, "score long, able boolean, above long")
    inside = F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id"))
    rank = (F.col("above") + inside).cast("long")
    return scored.join(broadcast_if_small(offsets), ["score", "able"], "left").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= wanted, rank).alias("rank")
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the ``documents`` table in ``folder``, drawn to resemble the ``benchmark`` table."""
    return resample(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
