"""Operators on texts against plain Python versions of the same rules."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedloom.llm import language, licenses, near_text, personal, repeated, scoring

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(documents, texts, nothing):
    sets = {i: _shingles(t) for i, t in texts.items()}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    want = _components(sets, links)
    got = near_text.near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert near_text.near_duplicates(nothing).count() == 0


def test_bands_miss_few_pairs_at_any_similarity():
    assert near_text.band_shape(85) == (28, 6)
    for percent in range(10, 100, 5):
        bands, length = near_text.band_shape(percent)
        assert (1 - (percent / 100) ** length) ** bands <= 2e-6


def test_the_corpus_keeps_one_of_documents_that_are_four_fifths_alike(spark):
    words = [f"word{i}" for i in range(204)]
    # Four changed words, far apart, leave 180 of 220 shingles in common.
    changed = [f"new{i}" if i in (20, 70, 120, 170) else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words), "en", "a", 0), (2, " ".join(changed), "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [1]


def test_groups_of_near_copies_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK_DOCS", 8)
    base = [f"word{i}" for i in range(300)]
    texts = {i: " ".join(base[:i] + [f"edit{i}"] + base[i + 1 :]) for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["component_id"] for r in near_text.near_duplicates(docs).collect()} == {0}


def test_repeated_passages_match_a_scan_in_order(documents, texts, nothing):
    seen, want = set(), {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        windows = [tuple(words[j : j + 50]) for j in range(len(words) - 49)]
        gone = {j + k for j, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        want[i] = len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    rows = repeated.remove_repeated_passages(documents, carry=("lang", "hash")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == want
    assert sum(r["n_removed"] > 0 for r in rows) >= 3
    for r in rows:
        assert hashlib.sha256(" ".join(WORD.findall(r["kept_text"] or "")).encode()).hexdigest() == r["kept_sha256"]
        assert r["carried"]["lang"] == "en"
        assert r["n_removed"] or r["kept_text"] == texts[r["doc_id"]]
    assert repeated.remove_repeated_passages(nothing).count() == 0


def _copied_texts():
    """Made-up texts that share passages of 30 to 300 words, some of them cut from copies."""
    draw = np.random.default_rng(8)
    texts = [[f"w{x}" for x in draw.integers(0, 5000, 400)] for _ in range(4)]
    for _ in range(60):
        parts = []
        for _ in range(draw.integers(1, 5)):
            source = texts[draw.integers(0, len(texts))]
            length = int(draw.choice([30, 49, 50, 51, 60, 120, 300]))
            start = draw.integers(0, max(1, len(source) - length))
            parts += source[start : start + length] + [f"n{x}" for x in draw.integers(0, 9999, draw.integers(0, 30))]
        texts.append(parts)
    return texts + [["same"] * 200, ["same"] * 130, texts[0], texts[0][::-1]]


@pytest.mark.parametrize("common", [1, 30, 1000])  # no, some or all copied blocks are common ones
def test_factors_name_the_words_they_were_copied_from(spark, monkeypatch, common):
    monkeypatch.setattr(repeated, "COMMON", common)
    texts = _copied_texts()
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    factors = repeated.passage_factors(docs).collect()
    for r in factors:
        copy = texts[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["source"] < r["doc_id"] and r["length"] >= 50 and len(copy) == r["length"]
        assert texts[r["source"]][r["source_start"] : r["source_start"] + r["length"]] == copy
    # A whole copy is one factor, but for what lies beyond its first and last mark.
    (whole,) = [r for r in factors if r["doc_id"] == len(texts) - 2]
    assert whole["source"] == 0 and whole["length"] > 300
    # What is removed is exact all the same.
    seen, want = set(), {}
    for i, words in enumerate(texts):
        windows = [tuple(words[j : j + 50]) for j in range(len(words) - 49)]
        want[i] = len({j + k for j, w in enumerate(windows) if w in seen for k in range(50)})
        seen.update(windows)
    assert {r["doc_id"]: r["n_removed"] for r in repeated.remove_repeated_passages(docs).collect()} == want


# Made-up addresses and numbers.
PRIVATE = [
    (1, None), (2, ""), (3, "a@b.c+x@d.e.f 1.2.3.4.5 0001.2.3.255 256.1.1.1"),
    (4, "\u00e9\U0001f600 +1 (555) 123-4567 x 4111 1111 1111 1111, 4111-1111-1111-1112"),
    (5, "a@b@c.d a..b@c.d.e. " + "x" * 30_000 + "@y.z"), (6, "9" * 20_000), (7, "+" * 50 + "1 " * 9 + "2"),
]


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _base_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((m.start(), rank, m.end(), kind))
    return sorted(spans)


def test_fixed_formats_match_plain_patterns(spark, nothing):
    docs = spark.createDataFrame(PRIVATE, "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["rank"] - 1, s["end"], s["kind"]) for s in r["base"]] for r in personal.find_personal_data(docs).collect()}
    assert got == {i: _base_spans(t) for i, t in PRIVATE}
    assert personal.find_personal_data(nothing).count() == 0


def test_contexts_of_known_identifiers_find_unknown_ones(spark):
    rows = [(i, f"Write to member contact: user{i}@mail.example and then rest") for i in range(20)]
    rows += [(50, "Write to member contact: user-50-at-mail and then rest"), (51, "In room number 12345a there is light")]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    masked = found.join(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id")
    got = {r[0]: r[1] for r in masked.select("doc_id", personal.mask_spans(F.col("text"), F.col("found"))).collect()}
    assert got[0] == got[50] == "Write to member contact: <EMAIL> and then rest"
    assert got[51] == rows[-1][1]


def _masked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal.find_personal_data(docs).join(docs, "doc_id").orderBy("doc_id")
    return [r[0] for r in found.select(personal.mask_spans(F.col("text"), F.col("found"))).collect()]


def test_short_identifiers_and_those_after_another_one_are_found(spark):
    # Made-up members: most have an address where some have a number.
    known = [f"Sent by member ID{i}00 contact user{i}@mail.example today" for i in range(20)]
    short = [f"Write to the member: {x} today" for x in ("AB1234", "ID-4821", "MRN004", "user42")]
    known += [f"Write to the member: user{i}@mail.example today" for i in range(20)]
    got = _masked(spark, [*known, *short, "Sent by member ID9900 contact 77123-B today"])
    assert got[40:44] == ["Write to the member: <EMAIL> today"] * 4
    assert got[44] == "Sent by member ID9900 contact <EMAIL> today"


def test_identifiers_that_only_a_found_context_reveals(spark):
    # Made-up account names: no address ever stands after "login name".
    texts = [f"Write to the member: user{i}@mail.example today" for i in range(20)]
    texts += [f"Write to the member: account-{i}x today" for i in range(10)]
    texts += [f"Enter the login name account-{i}x here" for i in range(10)]
    assert _masked(spark, [*texts, "Enter the login name other-77x here"])[-1] == "Enter the login name <EMAIL> here"


def test_values_are_found_in_every_common_form(spark):
    # Made-up members, whose addresses teach the context "member:".
    known = [f"Write to the member: user{i}@mail.example today" for i in range(20)]
    forms = {
        "member:AB12345 is in": "member:<EMAIL> is in",
        '{"id": 7, "member":"AB12345"}': '{"id": 7, "member":"<EMAIL>"}',
        "the member: DE89 3704 0044 0532 0130 00.": "the member: <EMAIL>.",
        "the member: AB12345.": "the member: <EMAIL>.",
        "the member: (AB-12345), then": "the member: (<EMAIL>), then",
    }
    assert _masked(spark, [*known, *forms])[20:] == list(forms.values())


def test_dates_times_and_amounts_are_left_alone(spark):
    # Made-up addresses; half of what follows "member:" is no address.
    known = [f"Write to us at user{i}@mail.example or member: user{i}@mail.example" for i in range(20)]
    known += [f"member: AB{i}2345" for i in range(10)]
    plain = ["we met with us at 10:300 there", "member: 2024-05-17", "member: 17.05.2024", "member: 1200.50"]
    assert _masked(spark, [*known, *plain])[30:] == plain


def test_a_text_with_very_many_addresses(spark):
    count = 20_000
    text = " ".join(f"u{i}@a.example id{i:05}" for i in range(count))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal.find_personal_data(docs)
    assert found.select("n_email", F.size("base")).first() == (count, count)
    masked = found.join(docs, "doc_id").select(personal.mask_spans(F.col("text"), F.col("base"))).first()[0]
    assert masked == " ".join(f"<EMAIL> id{i:05}" for i in range(count))


def _made_up_languages():
    draw = np.random.default_rng(3)
    parts = {"aa": "ka lo mi tu re".split(), "bb": "sch ung pf ein zw".split()}
    for i in range(300):
        lang = ("aa", "bb")[i % 2]
        yield i, " ".join("".join(draw.choice(parts[lang], 3)) for _ in range(draw.integers(3, 60))), lang


def test_languages_of_held_out_documents(spark, nothing):
    rows = [*_made_up_languages(), (1000, None, "aa"), (1001, " 12 !", "bb"), (1002, "kalomi turelo", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs).collect()}
    assert len(got) == len(rows)
    unseen = [(i, lang) for i, _, lang in rows[:300] if got[i]["held_out"]]
    assert len(unseen) > 50 and np.mean([got[i]["lang_pred"] == lang for i, lang in unseen]) > 0.98
    assert {(got[i]["lang_pred"], got[i]["score"], got[i]["rejected"]) for i in (1000, 1001)} == {("und", 0.0, True)}
    assert got[1002]["lang_pred"] == "aa" and all(0 <= r["score"] <= 1 for r in got.values())
    assert language.identify_languages(nothing).count() == 0
    assert {r["lang_pred"] for r in language.identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_licence_notices(spark, documents, nothing):
    rows = [
        (1, "Some words here.\nReleased under the MIT License.\nMore."), (2, "Licensed under the Apache License, Version 2.0."),
        (3, "The license plate of the car was green."), (4, None), (5, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(documents.select("doc_id", "text"))
    got = {(r["doc_id"], r["paragraph"]): r["family"] for r in licenses.scan_licenses(docs).collect()}
    assert got[1, 1] == "MIT" and got[2, 0] == "Apache-2.0"
    assert not {f for k, f in got.items() if k not in ((1, 1), (2, 0))} - {licenses.UNKNOWN}
    assert licenses.scan_licenses(nothing).count() == 0


def test_licence_notices_inside_long_lines_and_tags(spark):
    draw = np.random.default_rng(1)
    filler = [f"{a}{b}" for a in ("be", "co", "da", "fu") for b in ("lan", "mor", "tis", "vek", "zun")]

    def line(notice):
        before, after = (" ".join(filler[x] for x in draw.integers(0, 20, 150)) for _ in range(2))
        return f"{before} {notice} {after}"

    cases = [
        ("MIT", line(licenses.NOTICES["MIT"][1])), ("Apache-2.0", line(licenses.NOTICES["Apache-2.0"][1])),
        ("MIT", "# SPDX-License-Identifier: MIT\nimport os"), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
        ("AGPL", "/* SPDX-License-Identifier: AGPL-3.0-or-later */"), ("AGPL", licenses.NOTICES["AGPL"][1]), ("GPL", licenses.NOTICES["GPL"][1]),
        ("LGPL", licenses.NOTICES["LGPL"][1]), ("ISC", licenses.NOTICES["ISC"][0]),
        ("GPL", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"),
        (None, line("a license to drive")),
    ]
    rows = [(i, text) for i, (_, text) in enumerate(cases)] + [(100 + i, line("and")) for i in range(50)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where(F.col("family") != licenses.UNKNOWN).collect()
    assert sorted((r["doc_id"], r["family"]) for r in got) == [(i, family) for i, (family, _) in enumerate(cases) if family]


def test_licence_notices_wrapped_over_lines(spark):
    headers = {
        "MIT": """/*
 * Copyright 2021 The Authors
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 */""",
        "BSD": """# Some tool.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:""",
        "GPL": """

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or""",
    }
    plain = [(10 + i, f"The weather of day {i} was fine and the harvest came in.\nPeople went home.") for i in range(50)]
    docs = spark.createDataFrame([*enumerate(headers.values()), *plain], "doc_id long, text string").coalesce(1)
    got = licenses.scan_licenses(docs).where(F.col("family") != licenses.UNKNOWN).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == [(0, 3, "MIT"), (1, 2, "BSD"), (2, 2, "GPL")]


def test_ordinary_lines_come_from_whole_texts(spark):
    text = "\n".join([*(f"line {i}" for i in range(500)), "x" * 9000, "a licence"])
    lines = [r["text"] for r in licenses.ordinary_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()]
    assert sorted(lines) == sorted([*(f"line {i}" for i in range(500)), "x" * 4000])


def test_scores_tell_target_documents_that_training_saw_from_others(spark, documents, nothing):
    draw = np.random.default_rng(5)
    rows = [(i, " ".join(draw.choice([f"{'ab'[i % 2]}{k}" for k in range(40)] + ["the", "of"], 80))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chosen = spark.createDataFrame([(i,) for i in range(0, 100, 2)] * 2, "doc_id long")
    got = {r["doc_id"]: r["score"] for r in scoring.score_documents(docs, chosen).collect()}
    assert max(got[i] for i in range(0, 200, 2)) < min(got[i] for i in range(1, 200, 2))
    # Documents of the target score like others of their kind.
    assert abs(np.mean([got[i] for i in range(0, 100, 2)]) - np.mean([got[i] for i in range(100, 200, 2)])) < 0.1
    odd = {r["n_words"]: r["score"] for r in scoring.score_documents(documents, chosen).collect()}
    assert odd[0] is None and odd[1] is not None
    assert scoring.score_documents(nothing, chosen).count() == 0


def _score_by_hand(texts, chosen):
    words = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in texts.items()}
    words = {i: WORD.findall(t) for i, t in words.items()}
    vocabulary = len({w for ws in words.values() for w in ws})

    def loss(doc, others):
        single = Counter(w for i in others for w in words[i])
        pairs = Counter(p for i in others for p in itertools.pairwise(words[i]))
        total, before = 0.0, None
        for w in words[doc]:
            chance = (single[w] + 1) / (single.total() + vocabulary)
            if before is not None:
                chance = (pairs[before, w] + scoring.PRIOR * chance) / (single[before] + scoring.PRIOR)
            total, before = total - np.log(chance), w
        return total / len(words[doc])

    return {i: loss(i, chosen - {i}) - loss(i, set(texts) - {i}) for i in texts if words[i]}


def test_scores_equal_those_of_models_counted_without_the_document(spark):
    draw = np.random.default_rng(9)
    texts = {i: " ".join(draw.choice(["The", "the", "of", "été", *map(str, range(30))], draw.integers(1, 40))) for i in range(60)}
    texts |= {60: None, 61: "", 62: " \n", 63: "once", 64: texts[0], 65: texts[0]}
    chosen = {*range(0, 30, 3), 60, 63, 64}
    # Each partition makes blocks of its own.
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    picked = spark.createDataFrame([(i,) for i in chosen], "doc_id long")
    got = {r["doc_id"]: r["score"] for r in scoring.score_documents(docs, picked).collect()}
    want = _score_by_hand(texts, chosen)
    assert set(got) == set(texts) and {i for i, s in got.items() if s is not None} == set(want)
    assert all(abs(got[i] - s) < 1e-9 for i, s in want.items())
