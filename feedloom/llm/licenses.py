"""Licence notices in documents, found by a paragraph classifier and confirmed by templates.

A logistic regression over hashed word one- to three-grams tells the licence family of each
line, and of each passage, inside a line or over several, that holds much of a notice.  It is trained in
numpy on varied copies of the notices below and on ordinary lines of the corpus.  A prediction counts only if the paragraph also holds
enough of a notice of that family; what reads like a licence but matches none is ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import mix, slices, split_words, text_bytes

# Licence families and the wordings by which a document names or grants them.
NOTICES = {
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "Released under the GNU AGPL version 3.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD 3-Clause License.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0": [
        "To the extent possible under law, the author has dedicated all copyright to this work to the public domain under CC0.",
        "Released under CC0 1.0 Universal.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "This software is licensed under the MIT license.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
# Identifiers that follow the tag "SPDX-License-Identifier:" in source files.
TAGS = {
    "AGPL": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "Apache-2.0": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "BSL-1.0": ["BSL-1.0"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "CC0": ["CC0-1.0"],
    "EPL-2.0": ["EPL-2.0"],
    "GPL": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "MIT": ["MIT"],
    "MPL-2.0": ["MPL-2.0"],
    "Unlicense": ["Unlicense"],
}
UNKNOWN, NONE = "unknown", "none"
FAMILIES = sorted(NOTICES)


def wordings(family: str) -> list[str]:
    """Notices and tags of a family."""
    return NOTICES[family] + [f"SPDX-License-Identifier: {tag}" for tag in TAGS[family]]


# Words that licence notices of other families are made of; these train the unknown class.
OTHER_NOTICES = [
    "Licensed under the {} License, version {}.",
    "This work is licensed under the {} license.",
    "All use is subject to the terms of the {} license agreement.",
    "Released under the {} Public License.",
]
BUCKETS = 1 << 16
# Ordinary paragraphs to train on, at most, and varied copies of each notice.
SAMPLE_PARAGRAPHS, COPIES = 6000, 60
LINE_CHARACTERS = 4000
# Share of a notice's three-grams that a paragraph must hold, and of its own in the notice.
LEAST_OVERLAP = 0.6
# Comment marks at both ends of a line, which a notice wrapped over several lines has inside.
MARKS = r"(?m)^[ \t]*(?:[*/#;%!]+|--+|<!--+)|[ \t](?:[*/#;%]+|--+>?)[ \t\r]*$"


@dataclass
class Paragraphs:
    """Hashed word n-grams of each line of some texts."""

    text: np.ndarray  # the text each line is in
    start: np.ndarray  # the line's first byte in all texts
    grams: list[tuple[np.ndarray, np.ndarray]]  # hash and line, for 1, 2 and 3 words


def paragraphs(column: pa.Array) -> Paragraphs:
    """Cut texts at newlines, and hash every one to three words inside a line."""
    data, offsets = text_bytes(column)
    words = split_words(column, lower=True)
    breaks = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    breaks = breaks[breaks < len(data)]
    line = np.searchsorted(breaks, words.starts, "right") - 1
    grams, value = [], words.hashes
    for size in (1, 2, 3):
        if size > 1:
            value = mix(value[:-1] * np.uint64(3) + words.hashes[size - 1 :])
        same = line[: len(value)] == line[size - 1 :][: len(value)]
        grams.append((value[same], line[: len(value)][same]))
    text = np.searchsorted(offsets, breaks, "right") - 1
    return Paragraphs(text, breaks, grams)


def _features(found: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and line of every n-gram."""
    return tuple(np.concatenate([g[i] if i else g[i] & np.uint64(BUCKETS - 1) for g in found.grams]).astype(np.int64) for i in (0, 1))


@dataclass
class LicenseModel:
    """Weights of each n-gram bucket and class; the last two classes are unknown and none."""

    weights: np.ndarray
    bias: np.ndarray
    threshold: float = 0.5

    def shares(self, buckets: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
        """Probability of each class for each line."""
        size = np.sqrt(np.maximum(np.bincount(line, minlength=lines), 1))
        logits = np.stack([np.bincount(line, w[buckets], lines) / size for w in self.weights.T], 1) + self.bias
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)


def _varied(draw: np.random.Generator, notice: str) -> str:
    """A notice as documents have it: with words left out or put before and after."""
    words = [w for w in notice.split() if draw.random() > 0.04]
    around = ["copyright", "2021", "by", "authors.", "see", "file", "*", "//", "#", "the", "project"]
    before, after = (list(draw.choice(around, draw.integers(0, 4))) for _ in range(2))
    return " ".join(before + words + after)


def train(ordinary: list[str], epochs: int = 8, rate: float = 1.0) -> LicenseModel:
    """Fit the classifier by stochastic gradient descent and set its threshold on unseen copies."""
    draw = np.random.default_rng(5)
    classes = [*FAMILIES, UNKNOWN, NONE]
    texts, want = [], []
    for k, family in enumerate(FAMILIES):
        for notice in wordings(family):
            texts += [notice, *(_varied(draw, notice) for _ in range(COPIES))]
            want += [k] * (COPIES + 1)
    for notice in OTHER_NOTICES:
        for _ in range(4 * COPIES):
            name = " ".join("".join(draw.choice(list("abcdefghiklmnoprstuv"), draw.integers(3, 9))) for _ in range(draw.integers(1, 3)))
            texts.append(_varied(draw, notice.format(name, draw.integers(1, 9))))
            want.append(len(FAMILIES))
    texts, want = texts + ordinary, np.array(want + [len(FAMILIES) + 1] * len(ordinary))
    buckets, line = _features(paragraphs(pa.array([t.replace("\n", " ") or " " for t in texts])))
    order = np.argsort(line, kind="stable")
    buckets, cut = buckets[order], np.searchsorted(line[order], np.arange(len(texts) + 1))
    model = LicenseModel(np.zeros((BUCKETS, len(classes)), np.float32), np.zeros(len(classes), np.float32))
    turn = draw.permutation(len(texts))
    unseen, seen = turn[: len(turn) // 5], turn[len(turn) // 5 :]
    for epoch in range(epochs):
        for i in draw.permutation(seen):
            own = buckets[cut[i] : cut[i + 1]]
            if len(own):
                error = model.shares(own, np.zeros(len(own), np.int64), 1)[0]
                error[want[i]] -= 1
                step = rate * (1 - epoch / epochs)
                np.subtract.at(model.weights, own, (step / np.sqrt(len(own)) * error).astype(np.float32))
                model.bias -= step * 0.1 * error
    sure = [model.shares(buckets[cut[i] : cut[i + 1]], np.zeros(cut[i + 1] - cut[i], np.int64), 1)[0] for i in unseen]
    named = np.array([s[: len(FAMILIES)].max() for s in sure])
    # The lowest score from which at most one in a hundred named families is wrong.
    wrong = np.array([s[: len(FAMILIES)].argmax() for s in sure]) != want[unseen]
    ranked = np.argsort(-named)
    good = np.flatnonzero(np.cumsum(wrong[ranked]) <= 0.01 * np.arange(1, len(ranked) + 1))
    model.threshold = float(min(0.9, named[ranked[good[-1]]])) if len(good) else 0.9
    return model


def _templates() -> list[tuple[int, int, np.ndarray]]:
    """Family, words in an n-gram, and n-grams of each wording: three words, or two for a tag."""
    out = []
    for k, family in enumerate(FAMILIES):
        for notice in wordings(family):
            size = min(3, len(notice.split()))
            out.append((k, size, np.unique(paragraphs(pa.array([notice])).grams[size - 1][0])))
    return out


def _passages(column: pa.Array, templates: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int, int, float, np.ndarray]]:
    """Passages, inside a line or over several, that hold enough of a notice.

    Consecutive lines that aren't blank, comment marks aside, are read as one paragraph, and every
    window in it a little longer than the notice is compared.  Returns first and last line (over
    all texts), family, overlap, and the n-gram buckets of each passage.
    """
    # A space for each mark keeps the number of lines, also where the last one is only a mark.
    column = pc.replace_substring_regex(column.fill_null(""), MARKS, " ")
    data, offsets = text_bytes(column)
    words = split_words(column, lower=True)
    if len(words.hashes) < 2:
        return []
    breaks = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    line = np.searchsorted(breaks[breaks < len(data)], words.starts, "right") - 1
    text = np.searchsorted(offsets, words.starts, "right")
    # A line without words, or another text, starts a new paragraph.
    block = np.concatenate([[0], np.cumsum((np.diff(line) > 1) | (np.diff(text) > 0))])
    grams, known = [words.hashes], {}
    for size in (2, 3):
        grams.append(mix(grams[-1][:-1] * np.uint64(3) + words.hashes[size - 1 :]))
        wanted = np.concatenate([t for _, n, t in templates if n == size])
        known[size] = np.flatnonzero((block[size - 1 :] == block[: len(grams[-1])]) & np.isin(grams[-1], wanted))
    found = []
    for family, size, template in templates:
        at = known[size][np.isin(grams[size - 1][known[size]], template)]
        # Last of these n-grams in the window that each of them starts.
        last = np.minimum(np.searchsorted(at, at + int(1.5 * len(template)) + 3), np.searchsorted(block[at], block[at], "right")) - 1
        least, done = LEAST_OVERLAP * len(template), -1
        for i in np.flatnonzero(last - np.arange(len(at)) + 1 >= least):
            low, high = at[i], at[last[i]] + size - 1
            overlap = len(np.unique(grams[size - 1][at[i : last[i] + 1]])) / len(template)
            if low > done and overlap >= LEAST_OVERLAP:
                done = high
                own = np.concatenate([g[low : high + 2 - k] for k, g in enumerate(grams, 1)])
                found.append((int(line[low]), int(line[high]), family, overlap, (own & np.uint64(BUCKETS - 1)).astype(np.int64)))
    return sorted(found, key=lambda x: -x[3])


def _scan(model: LicenseModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _templates()
        for batch in slices(batches):
            found = paragraphs(batch.column("text"))
            shares = model.shares(*_features(found), len(found.start))
            likely = np.flatnonzero(shares[:, -1] < 0.5)
            value, line = found.grams[2]
            rows, taken = [], set()
            for low, high, family, overlap, own in _passages(batch.column("text"), templates):
                share = model.shares(own, np.zeros(len(own), np.int64), 1)[0]
                lines = {(i, family) for i in range(low, high + 1)}
                if share[: len(FAMILIES)].argmax() == family and share[family] >= model.threshold and not lines & taken:
                    taken |= lines
                    first = int(np.searchsorted(found.text, found.text[low]))
                    rows.append((int(found.text[low]), low - first, FAMILIES[family], float(share[family]), float(overlap)))
            covered = {i for i, _ in taken}
            for i in likely:
                own = np.unique(value[np.searchsorted(line, i) : np.searchsorted(line, i, "right")])
                family = int(shares[i, : len(FAMILIES)].argmax())
                overlap = max(len(np.intersect1d(own, t)) / len(t) for k, n, t in templates if k == family and n == 3)
                sure = shares[i, family] >= model.threshold and overlap >= LEAST_OVERLAP
                if (i, family) in taken if sure else i in covered:
                    continue  # part of a notice found above
                score = shares[i, family] if sure else 1 - shares[i, -1]
                first = int(np.searchsorted(found.text, found.text[i]))
                rows.append((int(found.text[i]), int(i) - first, FAMILIES[family] if sure else UNKNOWN, float(score), float(overlap)))
            text, at, names, score, overlap = zip(*rows, strict=True) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text, pa.int64())), pa.array(at, pa.int64()),
                    pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(overlap, pa.float64()),
                ],
                ["doc_id", "paragraph", "family", "score", "overlap"],
            )

    return run


def ordinary_lines(docs: DataFrame) -> DataFrame:
    """At most ``SAMPLE_PARAGRAPHS`` lines from anywhere in the documents with the smallest hashes.

    Hashes of document and line number pick the lines.  Those with the word licence or copyright
    are left out, and of a line over ``LINE_CHARACTERS`` one piece of that length counts.
    """
    texts = docs.where("length(text) > 0").select(F.xxhash64("doc_id").alias("at"), "text")
    picked = texts.select("at").orderBy("at").limit(SAMPLE_PARAGRAPHS // 3).distinct()
    lines = texts.join(F.broadcast(picked), "at").select("at", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.where(~F.col("text").rlike("(?i)licen[cs]e|copyright") & (F.col("text") != ""))
    turn = F.xxhash64("at", "line")
    start = F.pmod(turn, F.greatest(F.char_length("text") - LINE_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    piece = F.substring("text", start, F.lit(LINE_CHARACTERS)).alias("text")
    return lines.select(turn.alias("turn"), piece).orderBy("turn", "text").limit(SAMPLE_PARAGRAPHS)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence notices and tags in every text, anywhere in a line or wrapped over several.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns a row for each passage that
    reads like a licence notice: ``doc_id``, ``paragraph`` (its first line, from 0), ``family`` or ``unknown``,
    ``score`` (the class probability) and ``overlap`` (the share of the family's closest notice that
    it holds).  Null and empty texts have no paragraphs.

    The lines of ``ordinary_lines`` teach the classifier what ordinary text is.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = train([r["text"] for r in ordinary_lines(docs).collect()])
    return docs.mapInArrow(_scan(model), "doc_id long, paragraph long, family string, score double, overlap double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table in ``folder``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
