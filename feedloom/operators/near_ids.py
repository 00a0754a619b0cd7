"""Ids that differ by one typing error.

Two texts that one added, dropped, replaced or swapped character sets apart have a text in common
when each may lose one character.  So ids are matched by what is left of them, never all with
all, and the few candidates are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.cleansing import trim_spaces

MISSING_IDS = ("", "Null", "None")
ID_DIGITS = 11


def _shortened(text: Column, length: Column) -> Column:
    """The text itself and each text that dropping one character leaves."""
    dropped = F.transform(
        F.sequence(F.lit(1), F.greatest(length, F.lit(1))),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)),
    )
    return F.array_distinct(F.concat(F.array(text), dropped))


def _one_error_apart(a: Column, b: Column) -> Column:
    """Whether two different texts are one error apart, a swap of neighbours included."""
    edits = F.levenshtein(a, b)
    # Two replaced characters are a swap if undoing it at the first difference gives the other text.
    differs = F.filter(F.sequence(F.lit(1), F.char_length(a)), lambda i: F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1)))
    at = F.get(differs, 0)
    swapped = F.concat(
        F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)),
        F.substring(a, at + 2, F.char_length(a)),
    )
    return (edits == 1) | ((edits == 2) & (F.char_length(a) == F.char_length(b)) & (swapped == b))


def misspelt_ids(records: DataFrame, column: str = "cve_nss", digits: int = ID_DIGITS) -> DataFrame:
    """Pairs of ids one typing error apart, at least one of them made of exactly ``digits`` digits.

    Ids lose leading and trailing spaces; null, empty, ``Null`` and ``None`` are no ids.  Returns ``id`` and
    ``other_id``, the smaller first, each with its number of records.  Records are counted before ids
    are matched, so an id on very many records costs no more than any other.
    """
    ids = records.select(trim_spaces(F.col(column)).alias("id")).where(~F.col("id").isin(*MISSING_IDS))
    # Only these lengths can be one error away from a well-formed id.
    length = F.char_length("id")
    counted = ids.where(length.between(digits - 1, digits + 1)).groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    keyed = counted.withColumn("left", F.explode(_shortened(F.col("id"), length)))
    good = keyed.where(F.col("id").rlike(rf"^[0-9]{{{digits}}}\z"))
    other = keyed.select(F.col("id").alias("other"), F.col("records").alias("other_records"), "left")
    # Of two well-formed ids the smaller looks for the larger.
    once = (F.col("id") < F.col("other")) | ~F.col("other").rlike(rf"^[0-9]{{{digits}}}\z")
    # Ids grow more than tenfold here, which Spark's size estimate misses: neither side may be broadcast.
    pairs = good.join(other.hint("merge"), "left").where((F.col("id") != F.col("other")) & once & _one_error_apart(F.col("id"), F.col("other")))
    first = F.col("id") < F.col("other")
    return pairs.select(
        F.least("id", "other").alias("id"),
        F.greatest("id", "other").alias("other_id"),
        F.when(first, F.col("records")).otherwise(F.col("other_records")).alias("id_records"),
        F.when(first, F.col("other_records")).otherwise(F.col("records")).alias("other_records"),
    ).distinct()
