"""Document scores by the cross-entropy difference of two n-gram language models.

A target model is counted over chosen documents and a background model over all of them.
Both are bigram models, smoothed by their unigrams, over one vocabulary: every word of the
corpus.  A document's score is the mean loss of a word under the target model less that under
the background model: the lower, the more the document reads like the target.  A document's
own counts are taken out of a model before the model scores it; otherwise the target's
documents would be recognised, not judged.

The models grow with the corpus, so no task or driver ever holds one.  Documents are dealt into
blocks of bounded size.  Each block sends the sorted hashes of its words and pairs, with their
counts, to as many ranges of hashes as there are blocks; each range adds them up and
answers with the sums in the order in which it was asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import inside, owners, runs, slices, split_words
from feedloom.session import broadcast_if_small, cut_lineage

# Bytes of text in a block, unless a single text is longer.
BLOCK_BYTES = 8 << 20
# Bits of a word's or pair's hash.  Of a trillion different ones, one in 300 shares its hash.
KEY_BITS = 48
# Weight of the unigram estimate, in observations.
PRIOR = 5.0
_SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def _pack(*columns: np.ndarray) -> bytes:
    """Compress whole numbers by their bytes of equal weight, of which most are zero."""
    flat = np.concatenate(columns).astype("<i8").view(np.uint8).reshape(-1, 8)
    return pa.Codec("zstd").compress(flat.T.tobytes(), asbytes=True)


def _unpack(rows: pa.Table | pa.RecordBatch, columns: int) -> list[np.ndarray]:
    """The columns of each row's ``packed``, which have ``size`` numbers each."""
    codec, out = pa.Codec("zstd"), []
    for size, packed in zip(rows.column("size").to_pylist(), rows.column("packed").to_pylist(), strict=True):
        raw = np.frombuffer(codec.decompress(packed, 8 * size * columns, asbytes=True), np.uint8)
        out.append(raw.reshape(8, -1).T.copy().view("<i8").reshape(columns, size))
    return out


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make one compressed row of the documents of each block."""
    first = TaskContext.get().partitionId() << 32
    for at, batch in enumerate(slices(batches, limit=BLOCK_BYTES)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([first + at]), pa.array([sink.getvalue().to_pybytes()])], ["block", "packed"])


class Block:
    """Words and word pairs of a block's documents.

    ``keys`` are their distinct hashes, even for words and odd for pairs; ``place`` finds the key of
    each word, then of each pair, and ``own`` tells how often it occurs in its own text.
    """

    def __init__(self, packed: bytes) -> None:
        self.docs = pa.ipc.open_stream(packed).read_next_batch()
        self.chosen = self.docs.column("chosen").to_numpy(zero_copy_only=False)
        words = split_words(self.docs.column("text"), lower=True)
        self.sizes, self.word_text = words.counts(), owners(words.bounds)
        self.starts = np.flatnonzero(inside(words.bounds, 2))
        self.text = np.concatenate([self.word_text, self.word_text[self.starts]])
        both = np.concatenate([words.hashes, runs(words.hashes, 2)[self.starts]]) >> np.uint64(65 - KEY_BITS)
        both = both.astype(np.int64) * 2 + (np.arange(len(both)) >= len(words.hashes))
        self.keys, self.place = np.unique(both, return_inverse=True)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each key occurs in the block, and in its chosen documents."""
        size = len(self.keys)
        return np.bincount(self.place, minlength=size), np.bincount(self.place[self.chosen[self.text]], minlength=size)

    def own(self) -> np.ndarray:
        _, back, times = np.unique(self.text * len(self.keys) + self.place, return_inverse=True, return_counts=True)
        return times[back]

    def losses(self, counts: np.ndarray, own: np.ndarray, counted: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
        """Mean loss of each text's words in nats; NaN for a text without words.

        ``counts`` has the model's count of each key, ``counted`` whether it was counted over a text.
        """
        left = counts[self.place] - counted[self.text] * own
        words, pairs = np.split(left, [len(self.word_text)])
        chance = (words + 1) / (total - counted * self.sizes + vocabulary)[self.word_text]
        chance[self.starts + 1] = (pairs + PRIOR * chance[self.starts + 1]) / (words[self.starts] + PRIOR)
        sums = np.bincount(self.word_text, -np.log(chance), len(self.sizes))
        return np.where(self.sizes > 0, sums / np.maximum(self.sizes, 1), np.nan)


def _ask(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Steps between the sorted keys of each block, and their counts, cut by range."""
    width = (1 << KEY_BITS) // ranges + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column("block").to_pylist(), batch.column("packed"), strict=True):
                block = Block(packed.as_py())
                at, counts = block.keys // width, block.counts()
                cuts = np.flatnonzero(np.diff(at, prepend=-1, append=ranges))
                parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                rows = [_pack(np.diff(block.keys[x], prepend=0), *(c[x] for c in counts)) for x in parts]
                columns = np.full(len(rows), number), at[cuts[:-1]], np.diff(cuts)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(rows, pa.binary())], ["block", "range", "size", "packed"]
                )

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Sums over all blocks for the keys of one range, as each block listed them.

    The first row also tells how many different words the range has, and their sums.
    """
    parts = _unpack(asked, 3)
    keys, place = np.unique(np.concatenate([x[0].cumsum() for x in parts]), return_inverse=True)
    sums = [np.bincount(place, np.concatenate([x[i] for x in parts])).astype(np.int64) for i in (1, 2)]
    cuts = np.cumsum([x.shape[1] for x in parts])[:-1]
    rows = [_pack(*(x[p] for x in sums)) for p in np.split(place, cuts)]
    word = keys % 2 == 0
    totals = np.zeros((3, len(rows)), np.int64)
    totals[:, 0] = word.sum(), *(x[word].sum() for x in sums)
    return pa.table(
        [*(asked.column(x) for x in ("block", "range", "size")), pa.array(rows, pa.binary()), *map(pa.array, totals)],
        names=["block", "range", "size", "packed", "words", "n", "n_target"],
    )


def _score(vocabulary: int, total: int, total_target: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(blocks.column("packed")[0].as_py())
        sums = _unpack(answers.sort_by("range"), 2) or [np.zeros((2, 0), np.int64)]
        (background, target), own, everywhere = np.concatenate(sums, 1), block.own(), np.ones(len(block.sizes), bool)
        like_target = block.losses(target, own, block.chosen, total_target, vocabulary)
        like_all = block.losses(background, own, everywhere, total, vocabulary)
        losses = [pa.array(x, from_pandas=True) for x in (like_target, like_all, like_target - like_all)]
        return pa.table(
            [block.docs.column("doc_id"), pa.array(block.sizes), *losses],
            names=["doc_id", "n_words", "target_loss", "background_loss", "score"],
        )

    return run


def score_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Score every whole text against the documents named in ``chosen``.

    ``docs`` holds ``doc_id`` and ``text``, ``chosen`` holds ``doc_id``; other columns are ignored, and ids
    may repeat in ``chosen``.  Returns ``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` (mean
    nats a word) and ``score``, their difference.  A text that is null or has no word has null
    losses and score.  Without target documents the target model knows no word, and scores
    only tell how common a document's words are.

    A word or pair is sent once for each block that holds it, however often it occurs there, and
    a range of hashes gets about as many of them as a block has.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    picked = chosen.select(F.col("doc_id").cast("long")).distinct().withColumn("chosen", F.lit(True))
    marked = docs.join(broadcast_if_small(picked), "doc_id", "left").withColumn("chosen", F.coalesce("chosen", F.lit(False)))
    blocks = cut_lineage(marked.mapInArrow(_deal, "block long, packed binary"))
    asked = blocks.select("block", "packed").mapInArrow(_ask(max(1, blocks.count())), "block long, range long, size long, packed binary")
    answers = cut_lineage(
        asked.groupBy("range").applyInArrow(
            _answer, "block long, range long, size long, packed binary, words long, n long, n_target long"
        )
    )
    totals = answers.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("words", "n", "n_target"))).first()
    answers = answers.select("block", "range", "size", "packed")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(*totals), _SCORES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each text of ``documents`` in ``folder`` reads like those labelled as good."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), good)
