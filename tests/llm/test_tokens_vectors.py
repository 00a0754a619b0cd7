"""Operators on tokens and vectors against exhaustive versions."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedloom.llm import near_vectors, neighbors, packing, segmentation

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


def _best_fit_decreasing(counts, size):
    room = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [i for i, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits, key=lambda i: room[i])] -= length
            else:
                room.append(size - length)
    return sorted(room)


def test_plans_equal_best_fit_decreasing_piece_by_piece():
    draw = np.random.default_rng(2)
    for _ in range(100):
        size = int(draw.choice([7, 16, 64]))
        lengths = draw.choice(np.arange(1, size + 1), draw.integers(1, min(size, 12)), replace=False)
        counts = {int(x): int(draw.integers(1, 9)) for x in lengths}
        taken = defaultdict(set)
        for length, first, last, sequence, each, offset in packing.plan(counts, size):
            for i in range(last - first + 1):
                start = offset + i % each * length
                place = set(range(start, start + length))
                assert not place & taken[sequence + i // each]
                taken[sequence + i // each] |= place
        assert all(t == set(range(len(t))) for t in taken.values())
        assert sorted(size - len(t) for t in taken.values()) == _best_fit_decreasing(counts, size)


def test_packed_pieces_hold_every_id_once(documents, texts, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    got, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents, RANKS).collect():
        assert r["length"] == len(r["ids"]) and r["doc_tokens"] == len(want[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        got[r["doc_id"]].append((r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in got.items()} == want
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.pack(nothing, RANKS).count() == 0


def test_long_white_space_is_tokenised_like_any_other():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    with open(RANKS, "rb") as f:
        own = packing.ByteTokenizer(f.read())
    many = 1_000_000
    mixed = " \n\t\u3000 \r" * 3000
    texts = [" " * many, "\n" * many, "a" * many, "one" + " " * many + "two", f"{mixed}x{mixed}<|endoftext|>{mixed}<|endoftext|>", "a\x1c" * 9000 + mixed + "\x1c"]
    for text in texts:
        assert own.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_segmentations_are_distinct_and_decode_to_the_text(documents, texts, nothing):
    samples = segmentation.sample_segmentations(documents, PIECES, k=3)
    rows = segmentation.decode_pieces(samples, PIECES).collect()
    ids = defaultdict(set)
    for r in rows:
        assert r["text"] == (texts[r["doc_id"]] or "")
        ids[r["doc_id"]].add(tuple(r["ids"]))
        assert r["log_inclusion"] <= 0 and r["log_probability"] <= 1e-9
    assert len(rows) == sum(map(len, ids.values())) and set(ids) == set(texts)
    assert segmentation.sample_segmentations(nothing, PIECES).count() == 0


def test_the_query_decodes_every_sample_to_its_text(spark, tmp_path):
    made = [(1, "two  words "), (2, " caf\u00e9 \U0001f600\n"), (3, ""), (4, None)]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = {r["doc_id"]: r["h"] for r in spark.createDataFrame(made, "doc_id long, text string").selectExpr(
        "doc_id", "xxhash64(coalesce(text, '')) AS h").collect()}
    rows = segmentation.segmentation_samples(spark, str(tmp_path), PIECES).collect()
    assert {r["doc_id"] for r in rows} == set(want) and all(r["text_hash"] == want[r["doc_id"]] for r in rows)


def test_words_added_together_get_the_chances_of_all_their_paths():
    with open(PIECES, "rb") as f:
        lattice = segmentation.Sampler(f.read()).lattice
    draw = np.random.default_rng(3)
    words = {"".join(draw.choice(list("\u2581aehinorst\u00e9\u4e2d\U0001f600"), draw.integers(1, 12))) for _ in range(3000)}
    lattice.add(sorted(words)[::2])
    lattice.add(sorted(words)[1::2])
    edge_at, piece, after, chance = lattice.arrays
    assert np.allclose(np.add.reduceat(np.exp(chance), edge_at[:-1]), 1) and edge_at[-1] == len(piece)
    # New words keep little: what a state and its edges take doesn't grow with Python objects.
    assert sum(x.nbytes for x in lattice.arrays) <= 20 * len(piece) + 8 * len(edge_at)
    assert (after < len(edge_at) - 1).all() and len(edge_at) - 1 == sum(map(len, words))


def test_long_batches_are_decoded_in_short_parts(monkeypatch):
    monkeypatch.setattr(segmentation, "_DECODED", 10)
    ids = [[1] * 4, None, [2] * 6, [], [3] * 25, [4], [5] * 10]
    parts = list(segmentation._short(pa.RecordBatch.from_pydict({"ids": pa.array(ids, pa.list_(pa.int32()))})))
    assert sum((p.column("ids").to_pylist() for p in parts), []) == ids
    assert all(len(p.column("ids").values) <= 10 or p.num_rows == 1 for p in parts) and len(parts) == 4


def test_first_two_samples_follow_the_law_of_draws_without_replacement():
    with open(PIECES, "rb") as f:
        sampler = segmentation.Sampler(f.read())
    states, first, both, rounds = sampler.prepare(["the"])[0], Counter(), Counter(), 6000
    chance = {}
    for i in range(rounds):
        drawn = sampler.sample(np.random.default_rng([1, i]), states, 2)
        a, b = (tuple(edges) for edges, _, _ in drawn)
        chance |= {tuple(edges): np.exp(total) for edges, total, _ in drawn}
        first[a] += 1
        both[a, b] += 1
    (a, b), _ = both.most_common(1)[0]
    assert abs(first[a] / rounds - chance[a]) < 0.03
    assert abs(both[a, b] / rounds - chance[a] * chance[b] / (1 - chance[a])) < 0.03


def _same(a, b):
    return len(a) == len(b) and all(x[0].tolist() == y[0].tolist() and x[1:] == y[1:] for x, y in zip(a, b, strict=True))


def test_texts_drawn_together_get_the_samples_that_each_gets_alone(monkeypatch):
    with open(PIECES, "rb") as f:
        sampler = segmentation.Sampler(f.read())
    draw = np.random.default_rng(5)
    # Made-up texts, some of them long, empty or outside the vocabulary.
    made = ["", "a", "\U0001f600 \u4e2d\n", *("".join(draw.choice(list("  aehinorst\u00e9"), n)) for n in (5, 40, 3000))]
    texts = sampler.prepare(made)
    together = sampler.sample_all([np.random.default_rng([1, i]) for i in range(len(texts))], texts, 4)
    alone = [sampler.sample(np.random.default_rng([1, i]), t, 4) for i, t in enumerate(texts)]
    assert all(map(_same, together, alone)) and len(together[0]) == 1 and len(together[-1]) == 4
    for near in (0, 1e9):  # how much of a path is looked at first makes no difference
        monkeypatch.setattr(segmentation, "_NEAR", near)
        again = sampler.sample_all([np.random.default_rng([1, i]) for i in range(len(texts))], texts, 4)
        assert all(map(_same, together, again))


def _vectors(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(20, 32))
    rows = [(i, (base[i % 20] + draw.normal(size=32) * draw.choice([0, 0.1, 0.3])).tolist()) for i in range(400)]
    rows += [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, []), (905, [1.0])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_linked_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 7)
    rows, vectors = _vectors(spark)
    unit = np.array([v for _, v in rows[:400]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    got = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(rows)
    found, there = sum(r["n_links"] for r in got.values()), linked.sum() - 400
    assert 0.98 * there <= found <= there
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(900, 906))
    assert near_vectors.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_links_are_found_among_vectors_with_a_common_direction(spark):
    draw = np.random.default_rng(4)
    common = np.eye(64)[0] * 0.85
    # Pairs that are just similar enough, each far from all others.
    own = draw.normal(size=(600, 63))
    own *= np.sqrt(1 - 0.85**2) / np.linalg.norm(own, axis=1, keepdims=True)
    aside = draw.normal(size=own.shape)
    aside -= (aside * own).sum(1, keepdims=True) / (own**2).sum(1, keepdims=True) * own
    aside *= np.linalg.norm(own, axis=1, keepdims=True) / np.linalg.norm(aside, axis=1, keepdims=True)
    turn = np.arccos(1 - 0.095 / (1 - 0.85**2))
    both = np.concatenate([own, np.cos(turn) * own + np.sin(turn) * aside])
    unit = np.concatenate([np.zeros((1200, 1)), both], 1) + common
    linked = (unit @ unit.T >= 0.9).sum() - 1200
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicate_vectors(vectors).agg(F.sum("n_links")).first()[0]
    assert linked >= 1200 and 0.95 * linked <= found <= linked


def test_vectors_of_every_length_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 20)
    draw = np.random.default_rng(6)
    # 60 vectors of 32 numbers, 40 of 24 and 5 of 8, each twice.
    once = [draw.normal(size=n).tolist() for n, count in ((32, 60), (24, 40), (8, 5)) for _ in range(count)]
    vectors = spark.createDataFrame(list(enumerate(once + once)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["component_id"] for r in near_vectors.near_duplicate_vectors(vectors).where("n_links > 0").collect()}
    assert len(got) == 210 and all(got[i] == got[i + 105] for i in range(105))


def test_nearest_codes_match_a_full_scan(spark):
    codes = neighbors.binary_codes(_vectors(spark)[1])
    rows = {r["id"]: r["code"] for r in codes.collect()}
    got = defaultdict(list)
    for r in neighbors.nearest_codes(codes, codes.where("id % 100 = 0"), k=7).orderBy("rank").collect():
        got[r["query_id"]].append((r["distance"], r["neighbor_id"]))
    assert set(got) == {i for i in rows if i % 100 == 0}
    for q, near in got.items():
        assert near == sorted((((rows[q] ^ c) & (2**64 - 1)).bit_count(), i) for i, c in rows.items())[:7]
    assert neighbors.nearest_codes(codes.limit(0), codes.limit(0)).count() == 0


def test_a_search_meets_few_codes_once_it_has_enough(spark, monkeypatch):
    draw = np.random.default_rng(8)
    values = draw.integers(-(2**63), 2**63, 20_000).tolist()
    codes = spark.createDataFrame(list(enumerate(values)), "id long, code long")
    look_up, met = neighbors._look_up, []

    def counted(active, index, radius):
        hits = look_up(active, index, radius).cache()
        met.append(hits.count())
        return hits

    monkeypatch.setattr(neighbors, "_look_up", counted)
    got = defaultdict(list)
    for r in neighbors.nearest_codes(codes, codes.where("id % 1000 = 0"), k=5).orderBy("rank").collect():
        got[r["query_id"]].append((r["distance"], r["neighbor_id"]))
    for q in range(0, 20_000, 1000):
        assert got[q] == sorted((((values[q] ^ c) & (2**64 - 1)).bit_count(), i) for i, c in enumerate(values))[:5]
    # Without a limit the last radii alone would give several thousand codes for each query.
    assert sum(met) < 20 * 300
