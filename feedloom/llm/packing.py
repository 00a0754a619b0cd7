"""Packing of tokenised documents into training sequences by best-fit decreasing.

Documents longer than a sequence are cut into full windows first.  The rest is packed from
the longest piece to the shortest, each into the open sequence with the least room that
still fits.  Pieces of one length are interchangeable, so the plan needs no more than the
number of pieces of each length: it is as short for a billion documents as for a thousand,
and each piece finds its place in it by its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.words import slices
from feedloom.session import broadcast_if_small, new_work_path

SEQUENCE_TOKENS = 1024
END_ID = 0
_PLACES = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long"

# Tokens that stand for themselves in a text, and their ids.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space that long is one piece of its own; the split above would backtrack through all of it.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class ByteTokenizer:
    """Byte-level BPE from the lines of a rank file: a base64 token and its id each."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.split = tiktoken.Encoding("split", pat_str=_SPLIT, mergeable_ranks=tokens, special_tokens=SPECIAL_TOKENS)
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=tokens, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; special tokens in it stand for themselves."""
        found, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            start, end = space.span()
            # The last space goes with the word after it, unless nothing or a special token follows.
            if end < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), end):
                end -= 1
            found += [self.split.encode_to_numpy(text[at:start], allowed_special="all"), self.whole.encode_to_numpy(text[start:end])]
            at = end
        found.append(self.split.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(found) if len(found) > 1 else found[0]


def _cut(ranks: bytes, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen, part = ByteTokenizer(ranks), defaultdict(int), TaskContext.get().partitionId()
        for batch in slices(batches):
            rows, pieces = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(tokenizer.encode(text or ""), END_ID).astype("<u4").tobytes()
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, part, seen[length]))
                    pieces.append(piece)
                    seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            cut = np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(cut), pa.array(np.frombuffer(b"".join(pieces), "<u4").astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), ids],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "part_rank", "ids"],
            )

    return run


class RoomTree:
    """Segment tree over the room left in open sequences: finds the least room that fits."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, room: int, there: bool) -> None:
        at = self.leaves + room
        self.any[at] = there
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def least(self, room: int) -> int | None:
        at = self.leaves + room
        while not self.any[at]:
            while at & 1:  # nothing further right below this parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.any[2 * at])
        return at - self.leaves


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for so many pieces of each length.

    Each row places the pieces of a length from first to last rank: so many in a sequence,
    from an offset on, then on to the next sequence.  Runs of sequences filled alike are
    handled as one, so the work depends on the number of lengths only.
    """
    tree, open_runs, rows, sequences = RoomTree(size), defaultdict(list), [], 0

    def leave(first: int, many: int, room: int) -> None:
        if many and room:
            open_runs[room].append((first, many))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.least(length)
            if room is None:
                room, first, many = size, sequences, -(-left // (size // length))
                sequences += many
            else:
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    tree.set(room, False)
            each = room // length
            take = min(left, many * each)
            rows.append((length, rank, rank + take - 1, first, each, size - room))
            full, rest = divmod(take, each)
            leave(first, full, room - each * length)
            if rest:
                leave(first + full, 1, room - rest * length)
            leave(first + full + bool(rest), many - full - bool(rest), room)
            rank, left = rank + take, left - take
    return rows


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``size`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored, and a null text is empty.  Each
    document's ids end with id 0.  Returns one row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids``, ``ids_crc32``, ``doc_tokens``, and its place:
    ``sequence_id`` and ``offset``.  Pieces fill a sequence from offset 0 without gaps.  What a
    sequence lacks to ``size`` is for the reader to pad.

    ``tokenizer_file`` lists byte tokens and their ranks.  It is read here and sent to the executors.  Token ids are written once, to
    the work folder; only piece lengths are gathered, one count for each length.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        ranks = f.read()
    path = new_work_path(spark, "pieces")
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _cut(ranks, size),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, part_rank long, ids array<int>",
    ).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(plan(counts, size), _PLACES)
    offsets = parts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(broadcast_if_small(offsets), ["part", "length"]).withColumn("rank", F.col("before") + F.col("part_rank"))
    step = F.col("rank") - F.col("first_rank")
    return (
        # The plan has a few rows for each length.
        ranked.join(F.broadcast(places), "length")
        .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            "doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens",
            (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + step % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place of every piece of the ``documents`` table in ``folder``, without the ids.

    The tokenizer defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), file).drop("ids")
