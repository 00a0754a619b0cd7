"""Importance resampling against plain Python versions of its rules."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa

from feedloom.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(p).encode() for p in [(w,) for w in words] + list(zip(words, words[1:]))]


def test_checksums_match_zlib_at_every_length():
    lengths = [1, 2, 63, 64, 65, 127, 128, 129, 1000, 70_001, 5]
    texts = [None, "", "  ", "Ab1 é中\U0001f600-x", "end", "start", " ".join("xyZ9"[i % 4] * n for i, n in enumerate(lengths)), "last"]
    words, word_text, pairs, pair_text = resampling.word_checksums(pa.array(texts))
    got = sorted([*zip(word_text.tolist(), words.tolist()), *zip(pair_text.tolist(), pairs.tolist())])
    assert got == sorted((i, zlib.crc32(f)) for i, t in enumerate(texts) for f in _features(t)[1])


def _expected(texts, target, percent=25, seed=7):
    def counts(all_texts):
        return Counter(zlib.crc32(f) % 10_000 for t in all_texts for f in _features(t)[1])

    s, t = counts(x for _, x in texts), counts(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    rows, able = {}, []
    for i, text in texts:
        words, features = _features(text)
        buckets = [zlib.crc32(f) % 10_000 for f in features]
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if len(words) >= 20:
            able.append(i)
    able.sort(key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


def test_draw_matches_its_rules(spark, documents, texts, nothing):
    target = [texts[94], "beta gamma", None]
    frame = spark.createDataFrame([(1, t, "x") for t in target], "item_id long, text string, doc_id string")
    for percent in (25, 100, 0):
        got = {r["doc_id"]: list(r)[1:] for r in resampling.resample(documents, frame, percent).collect()}
        assert got == _expected(sorted(texts.items()), target, percent)
    assert resampling.resample(nothing, frame).count() == 0
    assert resampling.resample(documents, frame.limit(0)).count() == len(texts)


def test_documents_like_the_target_are_drawn_more_often(spark):
    common, wanted = ("alpha beta gamma delta " * 6, "kappa lambda sigma tau " * 6)
    docs = spark.createDataFrame([(i, wanted if i % 2 else common) for i in range(2000)], "doc_id long, text string")
    drawn = resampling.resample(docs, spark.createDataFrame([(wanted,)], "text string")).where("rank is not null")
    ids = [r["doc_id"] for r in drawn.collect()]
    assert len(ids) == 500 and sum(i % 2 for i in ids) > 400


def test_tied_scores_are_ranked_by_id(spark):
    # Equal texts in one score level: ids decide, and repeated rows keep ranks whole.
    docs = spark.createDataFrame([(i % 900, "alpha beta " * 12) for i in range(1800)], "doc_id long, text string")
    rows = resampling.resample(docs, docs).where("rank is not null").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 451))
    order = [(-r["score"], r["doc_id"]) for r in rows]
    assert order == sorted(order)
