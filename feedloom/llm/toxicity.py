"""Toxicity of texts by a linear classifier on character n-grams.

N-grams of three to six characters come from lower-cased words, a space marking either end.
Each one's log-count ratio (how much more often toxic training texts hold it than others do)
scales its feature, so that logistic regression starts from the evidence of the counts.
N-grams whose shares differ by no more than chance would explain are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import slices
from feedloom.session import broadcast_if_small

LENGTHS = (3, 4, 5, 6)
# Labelled documents that the model learns from, at most, for each label.  Longer ones than
# SAMPLE_CHARS are passed over there: their label says little about most of their words.
SAMPLE_DOCS, SAMPLE_CHARS = 2000, 20_000
# Standard deviations by which the shares of an n-gram must differ, and texts it must be in.
LEAST_DEVIATION, LEAST_TEXTS = 4.0, 3
_FILTER_BITS = 20

_FOLD = np.array([ord(c) if (c := chr(i)).isalnum() else 32 for i in range(128)], np.uint32)


def _ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and text of every n-gram, one array pair for each length."""
    texts = [(t or "").lower() for t in column.to_pylist()]
    data = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).copy()
    plain = data < 128
    data[plain] = _FOLD[data[plain]]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    blank, code = data == 32, data
    for size in range(2, LENGTHS[-1] + 1):
        code = code[:-1] * np.uint32(0x01000193) + data[size - 1 :]
        if size not in LENGTHS or not len(code):
            continue
        # Within one text, and no separator but at the ends.
        good = text[: len(code)] == text[size - 1 :]
        for k in range(1, size - 1):
            good &= ~blank[k : len(code) + k]
        mixed = (code[good] ^ np.uint32(size * 0x9E3779B1 % 2**32)) * np.uint32(0x85EBCA6B)
        yield (mixed ^ mixed >> np.uint32(15)).view(np.int32), text[: len(code)][good]


def _distinct(text: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a text and a 32-bit item once, by text."""
    both = np.unique(text.astype(np.int64) << 32 | item.view(np.uint32))
    return (both >> 32).astype(np.int32), (both & 0xFFFFFFFF).astype(np.uint32).view(np.int32)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = list(_ngrams(batch.column("text"))) or [(np.zeros(0, np.int32),) * 2]
        text, item = _distinct(np.concatenate([t for _, t in found]), np.concatenate([h for h, _ in found]))
        cut = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(cut), pa.array(item))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), lists], ["doc_id", "toxic", "items"])


@dataclass
class ToxicityModel:
    """N-gram hashes in order, what each adds to a text's log odds, and the odds without any."""

    items: np.ndarray
    weights: np.ndarray
    bias: float

    def find(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``items`` the model knows, and their places in it."""
        if not len(self.items):
            return np.zeros(len(items), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.items, items), len(self.items) - 1)
        known = self.items[at] == items
        return known, at[known]


def _choose(items: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that tell the labels apart, and their log-count ratios."""
    sides = [np.unique(np.concatenate([x for x, y in zip(items, toxic, strict=True) if y == side]), return_counts=True) for side in (0, 1)]
    known = np.union1d(sides[0][0], sides[1][0])
    counts = np.zeros((2, len(known)))
    for count, (item, n) in zip(counts, sides, strict=True):
        count[np.searchsorted(known, item)] = n
    texts = np.bincount(toxic, minlength=2)[:, None]
    shares, pooled = counts / texts, counts.sum(0) / len(toxic)
    spread = np.sqrt(pooled * (1 - pooled) * (1 / texts).sum()) + 1e-12
    kept = (np.abs(shares[1] - shares[0]) >= LEAST_DEVIATION * spread) & (counts.sum(0) >= LEAST_TEXTS)
    smoothed = np.log((counts[:, kept] + 1) / (texts + 2))
    return known[kept], smoothed[1] - smoothed[0]


def fit(items: list[np.ndarray], toxic: np.ndarray, share: float, penalty: float = 1.0, steps: int = 200) -> ToxicityModel:
    """Learn from the distinct n-grams of each text and its label, 0 or 1.

    ``share`` is the share of toxic texts among all that are labelled; the bias accounts for a
    sample that holds more of them.  With one label only, every text gets that share.
    """
    if share in (0, 1):
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), 30.0 * (2 * share - 1))
    known, ratios = _choose(items, toxic)
    model = ToxicityModel(known, ratios, 0.0)
    found, at = model.find(np.concatenate(items))
    text = np.repeat(np.arange(len(items)), [len(x) for x in items])[found]
    value, n, size = ratios[at], len(items), len(ratios)
    # The largest curvature of the loss sets the length of the steps, which build up speed.
    way = np.ones(size)
    for _ in range(20):
        way = np.bincount(at, value * np.bincount(text, value * way[at], n)[text], size)
        curve = np.linalg.norm(way)
        way = way / max(curve, 1e-12)
    step = 1 / ((curve + n) / 4 + penalty)
    now = ahead = np.zeros(size + 1)
    speed = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.bincount(text, value * ahead[at], n) - ahead[-1])) - toxic
        slope = np.append(np.bincount(at, value * error[text], size) + penalty * ahead[:-1], error.sum())
        after, faster = ahead - step * slope, (1 + np.sqrt(1 + 4 * speed**2)) / 2
        now, ahead, speed = after, after + (speed - 1) / faster * (after - now), faster
    held = toxic.mean()
    return ToxicityModel(known, now[:-1] * ratios, float(now[-1] + np.log(share / (1 - share)) - np.log(held / (1 - held))))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to a bounded sample of labelled documents, those with the smallest id hashes.

    Takes ``doc_id`` and ``text`` of documents, ``doc_id`` and ``toxic`` (0 or 1, others are ignored) of
    labels.  Only the n-grams of at most ``SAMPLE_DOCS`` texts for each label reach the driver.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not counts:
        return fit([], np.zeros(0, int), 0.0)
    order, span = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)), 1 << 32
    picked = None
    for side, n in sorted(counts.items()):
        # Few rows beyond the sample are put in order.
        low = labels.where((F.col("toxic") == side) & (order <= min(span, 2 * span * SAMPLE_DOCS // n)))
        low = low.orderBy(order, "doc_id").limit(SAMPLE_DOCS)
        picked = low if picked is None else picked.union(low)
    texts = docs.select("doc_id", "text").where(F.char_length("text") <= SAMPLE_CHARS).join(broadcast_if_small(picked), "doc_id")
    found = texts.mapInArrow(_gather, "doc_id long, toxic int, items array<int>").toArrow().sort_by("doc_id")
    toxic = found.column("toxic").to_numpy().astype(int)
    if len(set(toxic.tolist())) < 2:
        return fit([], toxic, float(counts.get(1, 0) > counts.get(0, 0)))
    rows = found.column("items").combine_chunks()
    cut, flat = rows.offsets.to_numpy(), rows.values.to_numpy()
    items = [flat[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)]
    return fit(items, toxic, counts[1] / (counts[0] + counts[1]))


def _score(model: ToxicityModel):
    likely = np.zeros(1 << _FILTER_BITS, bool)
    likely[model.items.view(np.uint32) >> np.uint32(32 - _FILTER_BITS)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, places = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
            for item, text in _ngrams(batch.column("text")):
                some = likely[item.view(np.uint32) >> np.uint32(32 - _FILTER_BITS)]
                item, text = item[some], text[some]
                known, at = model.find(item)
                texts.append(text[known])
                places.append(at.astype(np.int32))
            text, at = _distinct(np.concatenate(texts), np.concatenate(places))
            odds = np.bincount(text, model.weights[at], batch.num_rows) + model.bias
            score = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def predict(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability (``score``) that each whole text is toxic, by ``doc_id``; a null text is empty."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_score(model), "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels that aren't held out, then score every document.

    Takes ``doc_id`` and ``text`` of ``docs``, ``doc_id`` and ``toxic`` of ``labels``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5 on, else 0).  A text that is null, empty or without known n-grams
    gets the score that the share of toxic labels gives it.  Without any label every score is about 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = predict(docs, train(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document of the ``documents`` table in ``folder``, as its ``labels`` table marks it."""
    return score_toxicity(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))
