"""Turns a table of documents into packed training sequences.

Each stage takes what the one before kept, with the columns of ``documents``, and hands on the
same columns; the last returns the packed pieces.  ``run`` writes every stage's result to the
work folder and reads it again, so a lost executor costs part of one stage only.

The language stage drops documents whose text is null or has no letter.  A text that a later
stage leaves empty stays, as a piece with nothing but the end-of-document id.
"""

from __future__ import annotations

import os
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.language import identify_languages
from feedloom.llm.near_text import near_duplicates
from feedloom.llm.packing import pack
from feedloom.llm.personal import find_personal_data, mask_spans
from feedloom.llm.repeated import remove_repeated_passages
from feedloom.session import broadcast_if_small, cut_lineage, new_work_path, work_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Documents whose id isn't in ``gone``; few ids are broadcast, many are joined by shuffle."""
    return docs.join(broadcast_if_small(cut_lineage(gone.select("doc_id"))), "doc_id", "left_anti").select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the classifier rejects; ``lang`` stays as it was."""
    return _without(docs, identify_languages(docs).where("rejected"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of documents at least 80% alike."""
    return _without(docs, near_duplicates(docs, percent=80).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out that an earlier document holds; a document may end up empty."""
    cut = remove_repeated_passages(docs, carry=("lang", "source"))
    size = F.char_length("kept_text").cast("long")
    return cut.select("doc_id", F.col("kept_text").alias("text"), "carried.lang", "carried.source", size.alias("n_chars"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    spans = find_personal_data(docs).where(F.size("found") > 0).select("doc_id", "found")
    found = F.coalesce("found", F.array().cast(spans.schema["found"].dataType))
    masked = docs.join(spans, "doc_id", "left").withColumn("text", mask_spans(F.col("text"), found))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece and its place in a training sequence."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the ``documents`` table in ``folder``.

    What a stage wrote is deleted once the next one has read it; only the last result stays.
    """
    docs, read = spark.read.parquet(f"{folder}/documents.parquet"), ExitStack()
    try:
        for name, stage in STAGES[:-1]:
            written = ExitStack()
            docs = written.enter_context(work_table(stage(spark, docs, folder), name.replace(" ", "-")))
            read.close()
            read = written
        name, stage = STAGES[-1]
        path = new_work_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
    finally:
        read.close()
    return spark.read.parquet(path)
