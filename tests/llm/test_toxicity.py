"""The toxicity classifier on made-up texts, where known words decide the label."""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from conftest import WORDS
from feedloom.llm import toxicity

# Stand-ins for insults, made up for the test.
BAD = ("grumblock", "snivelwit", "zörgling")


def _table(spark, count):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(count):
        words = [WORDS[k] for k in draw.integers(0, 20, draw.integers(5, 60))]
        if i % 6 == 0:
            words[draw.integers(0, len(words))] = BAD[i // 6 % 3].upper() + "!"
        rows.append((i, " ".join(words), i % 6 == 0, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean, score string").repartition(4)
    return docs, docs.select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.lit("y").alias("text"))


def test_unseen_documents_are_told_apart(spark):
    docs, labels = _table(spark, 1200)
    extra = [(5000, None), (5001, ""), (5002, "alpha beta"), (5003, "you grumblock"), (5004, "alpha beta " * 50_000), (5004, "GRUMBLOCK"), (5005, "x" * 300_000)]
    more = spark.createDataFrame(extra, "doc_id long, text string")
    rows = toxicity.score_toxicity(docs.select("doc_id", "text").union(more), labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 5000]
    assert {r["doc_id"] for r in held} == {i for i in range(1200) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r["predicted"] == (r["doc_id"] % 6 == 0) for r in held) >= 0.98 * len(held)
    assert all(r["predicted"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in rows)
    odd = sorted((r["doc_id"], r["predicted"]) for r in rows if r["doc_id"] >= 5000)
    assert odd == [(5000, 0), (5001, 0), (5002, 0), (5003, 1), (5004, 0), (5004, 1), (5005, 0)]


def test_labels_of_held_out_documents_are_never_read(spark):
    docs, labels = _table(spark, 300)
    turned = labels.withColumn("toxic", F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    one, two = (sorted(toxicity.score_toxicity(docs, x).collect()) for x in (labels, turned))
    assert one == two


def test_missing_labels(spark):
    docs, labels = _table(spark, 60)
    empty = labels.limit(0)
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, empty).collect()} == {0}
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, labels.where("toxic = 1")).collect()} == {1}
    unknown = labels.withColumn("toxic", F.lit(None).cast("int"))
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, unknown).collect()} == {0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_ngrams_lie_within_words_of_one_text():
    def count(*texts):
        found = list(toxicity._ngrams(pa.array(texts)))
        return sum(len(h) for h, _ in found), len(set(np.concatenate([h for h, _ in found]).tolist()))

    # " abc " has "abc", " ab", "bc ", " abc", "abc " and " abc ".
    assert count(" abc ") == (6, 6)
    assert count(" AbC", " abc ") == (3 + 6, 6)
    assert count("ab", "cd") == (0, 0)


def test_log_count_ratios():
    items = [np.array(x, np.int32) for x in ([1, 2], [1, 2], [1], [2], [2], [2])] * 10
    toxic = np.array([1, 1, 1, 0, 0, 0] * 10)
    known, ratios = toxicity._choose(items, toxic)
    assert known.tolist() == [1]  # 2 is in all of one side and most of the other: 3.5 deviations
    assert ratios[0] == np.float64(math.log(31 / 32) - math.log(1 / 32))
