"""The whole pipeline on made-up documents with odd rows."""

import os
import tempfile

import numpy as np

import corpus_pipeline
from feedloom.session import work_dir


def test_run_takes_documents_through_every_stage(spark):
    draw = np.random.default_rng(4)
    sounds = {"aa": "ka lo mi tu re".split(), "bb": "sch ung pf ein zw".split()}

    def text(lang, words):
        return " ".join("".join(draw.choice(sounds[lang], 4)) for _ in range(words))

    rows = [(i, text(("aa", "bb")[i % 2], 60), ("aa", "bb")[i % 2]) for i in range(200)]
    shared = text("aa", 80)
    rows += [
        (1000, None, "aa"), (1001, "", "aa"), (1002, "12 34", "bb"),
        (1003, rows[0][1], "aa"), (1004, rows[0][1] + " end", None),  # copies
        (1005, f"{shared} {text('aa', 60)}", "aa"), (1006, f"{text('aa', 60)} {shared}", "aa"),
        (1007, f"{text('aa', 20)} someone@mail.example {text('aa', 20)}", "aa"),
        (1008, text("bb", 30_000), "bb"),
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([(i, t, lang, None, None) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == list(corpus_pipeline.COLUMNS), name
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(texts) == {i for i, _, _ in rows} - {1000, 1001, 1002, 1003, 1004}
    assert texts[5] == rows[5][1] and "<EMAIL>" in texts[1007] and "someone" not in texts[1007]
    assert shared in texts[1005] and len(texts[1006].split()) == 60

    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(texts)
    assert packed.where("doc_id = 1008").count() > 50
    # Nothing is left of the stages in between.
    left = os.listdir(os.path.join(work_dir(spark).removeprefix("file:"), "feedloom"))
    assert not [x for x in left if x.startswith(("language-", "near-duplicates-", "repeated-passages-", "personal-data-"))]
