"""Language identification by averaged hashed subword embeddings and a linear softmax.

Subwords are the two- to four-byte pieces of a text after A-Z are lowered and white space,
digits and punctuation are made one separator.  Each piece has an embedding by its hash; a
text's mean embedding goes through a linear layer.  As both steps are linear, prediction
reads one row of class scores per piece.  Numpy trains the model by stochastic gradient
descent on a bounded sample; Spark applies it to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.words import slices, text_bytes
from feedloom.session import broadcast_if_small

UNKNOWN = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
# Labelled documents the model is trained on, at most, for each language, and those that
# set the scale and the threshold of its scores.
SAMPLE_DOCS, CALIBRATION_DOCS = 600, 200
# Share of correctly labelled documents that calibration may reject.
REJECTED_SHARE = 0.001

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*range(65), *range(91, 97), *range(123, 128)]] = 32


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text of every subword piece, one array pair per piece length."""
    data, offsets = text_bytes(batch.column("text"))
    data = _FOLD[data].astype(np.uint32)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    blank = data == 32
    code = data.copy()
    for size in (2, 3, 4):
        code = code[:-1] * np.uint32(0x01000193) + data[size - 1 :]
        if not len(code):
            return
        # A piece lies in one text and has no separator inside, only at its ends.
        good = text[: len(code)] == text[size - 1 :]
        for k in range(1, size - 1):
            good &= ~blank[k : len(code) + k]
        good &= ~(blank[: len(code)] & blank[size - 1 :])
        mixed = (code[good] ^ np.uint32(size)) * np.uint32(0x9E3779B1)
        yield mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), text[: len(code)][good]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = list(_pieces(batch))
        both = np.concatenate([t.astype(np.int64) * BUCKETS + b for b, t in found] or [np.zeros(0, np.int64)])
        keys, times = np.unique(both, return_counts=True)
        cut = np.searchsorted(keys, np.arange(batch.num_rows + 1) * BUCKETS).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(pa.array(cut), pa.array(x))
            for x in ((keys % BUCKETS).astype(np.int32), times.astype(np.float32))
        ]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), *lists], ["lang", "buckets", "times"])


@dataclass
class LanguageModel:
    """Class scores of each subword bucket, and what calibrates the probabilities."""

    languages: list[str]
    bias: np.ndarray
    table: np.ndarray  # buckets x languages: embeddings times the linear layer
    temperature: float = 1.0
    threshold: float = 0.0


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _scores(rows: list[tuple[np.ndarray, np.ndarray]], model: LanguageModel) -> np.ndarray:
    return np.array([t @ model.table[b] / max(t.sum(), 1) for b, t in rows]).reshape(-1, len(model.languages)) + model.bias


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 30, rate: float = 2.0) -> LanguageModel:
    """Train on (buckets, times) rows; a fixed seed makes the model repeatable."""
    languages = sorted(set(labels))
    want = np.array([languages.index(x) for x in labels])
    draw = np.random.default_rng(7)
    embed = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(len(rows)):
            buckets, times = rows[i]
            if not len(buckets):
                continue
            share = times / times.sum()
            mean = share @ embed[buckets]
            error = _softmax((mean @ layer + bias)[None])[0]
            error[want[i]] -= 1
            back = layer @ error
            layer -= step * 0.5 * np.outer(mean, error)
            bias -= step * 0.02 * error
            embed[buckets] -= step * 10 * share[:, None] * back
    return LanguageModel(languages, bias, embed @ layer)


def calibrate(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray]], labels: list[str]) -> LanguageModel:
    """Set the temperature with the least log loss on unseen rows, then the rejection threshold."""
    known = [i for i, x in enumerate(labels) if x in model.languages and len(rows[i][0])]
    if not known:
        return model
    scores, want = _scores([rows[i] for i in known], model), np.array([model.languages.index(labels[i]) for i in known])

    def loss(t: float) -> float:
        return -np.log(_softmax(scores / t)[np.arange(len(want)), want] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    best = _softmax(scores / model.temperature)
    right = best.max(1)[best.argmax(1) == want]
    if len(right):
        # A quarter of the way from an even guess to the lowest tolerated score: only texts much
        # further from every language than labelled ones are rejected.
        floor = 1 / max(1, len(model.languages))
        model.threshold = float(floor + (np.quantile(right, REJECTED_SHARE) - floor) / 4)
    return model


def train(docs: DataFrame) -> LanguageModel:
    """Fit and calibrate a model on a sample of labelled documents.

    Takes ``doc_id``, ``text`` and ``lang``.  Of each language the documents with the
    smallest hashes of ``doc_id`` are used, ``SAMPLE_DOCS`` to fit and ``CALIBRATION_DOCS`` to
    calibrate; only their piece counts reach the driver.
    """
    labelled = docs.where("lang is not null and text is not null")
    size, span = SAMPLE_DOCS + CALIBRATION_DOCS, 1 << 32
    order = F.pmod(F.xxhash64("doc_id"), F.lit(span))
    # Of a frequent language, hashes low enough for about twice the sample are all that is ranked.
    counts = broadcast_if_small(labelled.groupBy("lang").count())
    low = labelled.select("doc_id", "lang").join(counts, "lang").where(order / span * F.col("count") <= 2 * size)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    picked = low.withColumn("rank", rank).where(F.col("rank") <= size).select("doc_id")
    counted = (
        labelled.join(broadcast_if_small(picked), "doc_id", "left_semi")
        .select("text", F.concat(F.lpad(F.hex(order), 16, "0"), "lang").alias("lang"))
        .mapInArrow(_count, "lang string, buckets array<int>, times array<float>")
        .toArrow()
    )
    if not counted.num_rows:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    tagged = counted.column("lang").to_pylist()
    lists = [counted.column(x).combine_chunks() for x in ("buckets", "times")]
    # In the order of the hashes, so that the model doesn't depend on the order of arrival.
    rows = [(tagged[i][16:], *(x[i].values.to_numpy() for x in lists)) for i in np.argsort(tagged)]
    unseen = rows[1 :: size // CALIBRATION_DOCS]
    seen = [x for i, x in enumerate(rows) if i % (size // CALIBRATION_DOCS) != 1]
    model = fit([x[1:] for x in seen], [x[0] for x in seen])
    return calibrate(model, [x[1:] for x in unseen], [x[0] for x in unseen])


def _predict(model: LanguageModel):
    table = np.ascontiguousarray(model.table.T)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, classes = batch.num_rows, len(model.languages)
            total, times = np.zeros((n, classes)), np.zeros(n)
            for buckets, text in _pieces(batch):
                times += np.bincount(text, minlength=n)
                for c in range(classes):
                    total[:, c] += np.bincount(text, table[c][buckets], n)
            shares = _softmax((total / np.maximum(times, 1)[:, None] + model.bias) / model.temperature)
            best, score = shares.argmax(1), shares.max(1)
            written = batch.column("written").to_numpy(zero_copy_only=False)
            names = np.where(written, np.array(model.languages, object)[best], UNKNOWN)
            score = np.where(written, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(score < model.threshold) if model.threshold else pa.array(~written)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return run


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``lang_pred``, ``score`` (the calibrated
    probability, 0 to 1) and ``rejected``: the score is below what nearly all labelled texts
    reach.  A text that is null or has no letter gets ``und``, score 0, and is rejected.
    """
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written")
    return docs.select("doc_id", F.col("text").cast("string"), written).mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double, rejected boolean"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, then predict all.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored.  Adds ``held_out`` to what
    ``predict`` returns.  Without any labelled document every text gets ``und``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    model = train(docs.where(~held_out()))
    if not model.languages:
        found = docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    else:
        found = predict(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document of the ``documents`` table in ``folder``."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
