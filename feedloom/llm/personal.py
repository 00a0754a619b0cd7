"""Personal data in text: fixed formats, then identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their formats.  These
seeds show which words lead up to identifiers.  A graph joins such contexts with the values
that follow them; scores pass between both sides for a few rounds, and values of unknown
format in contexts that score high are added.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import cut_lineage

# The lookbehinds and possessive quantifiers only save time: without them a long run of
# characters that fit would be read again from each of its positions.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
# An identifier of unknown format: letters and digits, joined by at most two marks at a time, with
# a digit or an at sign.  It may also stand in short groups, as account numbers often do.
_IN, _JOIN = r"[\p{L}\p{N}_@]", r"[./+%-]"
_GROUPS = rf"(?=[A-Z0-9]{{2,4}} )[A-Z]*+[0-9][A-Z0-9]*+(?: (?=[A-Z]{{0,3}}[0-9])[A-Z0-9]{{2,4}}(?!{_JOIN}{{0,2}}{_IN})){{2,8}}+"
_WORD = rf"(?=[\p{{L}}_]*+(?:{_JOIN}{{1,2}}[\p{{L}}_]++)*+{_JOIN}{{0,2}}[0-9@]){_IN}++(?:{_JOIN}{{1,2}}{_IN}++)*+"
CANDIDATE = rf"(?<!{_IN})(?<!{_IN}{_JOIN})(?<!{_IN}{_JOIN}{{2}})(?:{_GROUPS}|{_WORD})"
LEAST_LENGTH = 5
# Dates and decimal numbers, which stand in many places where identifiers do.
PLAIN = r"^(?:[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{2,4}|[0-9]+\.[0-9]{1,2}%?)(?:T[0-9]*)?$"
# A name with its sign, as in "member:", or else two words.
CONTEXT = r"((?<![^\s:=#])[^\s:=#]++[:=#]++|(?<!\S)\S++\s++\S++(?<![:=#]))\s*+$"
# Quotes and brackets don't tell contexts apart.  Other identifiers in a context differ each
# time, so their kind of word stands for them.
MARKS = (
    (r"[\"'{}\[\]()<>,;|]", " "), (r"\s+(?=[:=#])", ""),
    (r"(?<!\S)(?=\S{5})[^\s@]*+@\S*?(?=[:=#]?(?:\s|$))", "@"), (r"(?<!\S)(?=\S{5})[^\s0-9@]*+[0-9]\S*?(?=[:=#]?(?:\s|$))", "0"),
)
# Characters before a value in which its context is looked for.
CONTEXT_LENGTH = 80
# Earlier values that a context may reach back over.
CONTEXT_VALUES = 3

ROUNDS = 3
# What the scores of a context's different values must add up to, and be on average.  Values
# of unknown format count as 0 at first, so the average is low even for a telling context.
LEAST_SUPPORT, LEAST_SCORE = 5.0, 0.3
# Share of a context's values that must be sure before dates and decimal numbers in it count.
LEAST_SURE = 0.9
_FOUND = "array<struct<start:int,end:int,value:string,context:string>>"


def _let(value: Column, use: Callable) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parts(items: Column) -> Column:
    """An array cut into as many parts as a part has items."""
    size = F.ceil(F.sqrt(F.size(items) + 1)).cast("int")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size), lambda i: F.slice(items, i, size))


def _running(numbers: Column, combine: Callable) -> Column:
    """Running total or maximum of whole numbers from 0 up.

    Adding to an array copies it, so parts are summed first and then filled in one by one.
    """

    def grow(start: Column, items: Column) -> Column:
        return F.aggregate(items, F.array(start), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def over(parts: Column) -> Column:
        starts = grow(F.lit(0), F.transform(parts, lambda part: F.aggregate(part, F.lit(0), combine)))
        starts = F.slice(starts, F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, starts, lambda part, start: F.slice(grow(start, part), F.lit(2), F.size(part))))

    return _let(numbers, lambda x: _let(_parts(x), over))


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _located(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: start and end in characters, value, context before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    last = lambda x: F.right(x, F.lit(CONTEXT_LENGTH))

    def measured(value: Column, gap: Column) -> Column:
        size = F.char_length(value)
        return F.struct(
            value.alias("value"), size.alias("size"), (F.char_length(gap) + size).alias("step"),
            last(gap).alias("gap"), last(F.concat(last(gap), last(value))).alias("tail"),
        )

    def context(items: Column, i: Column) -> Column:
        earlier = [F.coalesce(F.get(items, i - k)["tail"], F.lit("")) for k in range(CONTEXT_VALUES, 0, -1)]
        found = last(F.concat(*earlier, F.get(items, i)["gap"]))
        for word, mark in MARKS:
            found = F.regexp_replace(found, word, mark)
        return F.lower(F.regexp_extract(found, CONTEXT, 1))

    def placed(items: Column) -> Column:
        def row(ends: Column) -> Callable:
            return lambda x, i: F.struct(
                (F.get(ends, i) - x["size"]).alias("start"), F.get(ends, i).alias("end"), x["value"], context(items, i).alias("context")
            )

        ends = _running(F.transform(items, lambda x: x["step"]), lambda a, b: a + b)
        return _let(ends, lambda e: F.transform(items, row(e)))

    return F.when(F.size(values) > 0, _let(F.zip_with(values, gaps, measured), placed)).otherwise(F.array().cast(_FOUND))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.char_length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(10, 15)
    return F.lit(True)


def _checked(kind: str) -> Column:
    return F.filter(kind, lambda x: _valid(kind, x["value"]))


def _span(x: Column, kind: Column | str) -> Column:
    """A span that sorts by start, then by the order of the kinds."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    rank = F.array_position(F.array(*map(F.lit, KINDS)), kind)
    return F.struct(x["start"].alias("start"), rank.alias("rank"), x["end"].alias("end"), kind.alias("kind"))


def _spans(kind: str) -> Column:
    return F.transform(kind, lambda x: _span(x, kind))


def _seeds(column: str, kind: str | None) -> Column:
    return F.transform(column, lambda x: F.struct(x["context"], x["value"], F.lit(kind).cast("string").alias("kind")))


def _apart(others: Column, base: Column) -> Column:
    """Those of ``others``, which don't overlap one another, that overlap no span of ``base``."""
    event = lambda x, other: F.struct(x["start"].alias("start"), x["end"].alias("end"), other.alias("other"))
    none = F.lit(None).cast(_FOUND[len("array<") : -1])
    events = F.sort_array(F.concat(F.transform(others, lambda x: event(x, x)), F.transform(base, lambda x: event(x, none))))

    def free(events: Column) -> Column:
        reach = _running(F.transform(events, lambda x: F.when(x["other"].isNull(), x["end"]).otherwise(0)), _larger)

        def kept(reach: Column) -> Column:
            before = lambda x, i: F.coalesce(F.get(reach, i - 1), F.lit(0)) <= x["start"]
            after = lambda x, i: F.coalesce(F.get(events, i + 1)["start"] >= x["end"], F.lit(True))
            return F.transform(events, lambda x, i: F.when(before(x, i) & after(x, i), x["other"]))

        return F.filter(_let(reach, kept), lambda x: x.isNotNull())

    return _let(events, free)


def base_spans(docs: DataFrame) -> DataFrame:
    """Spans of the four fixed formats, with their contexts, and candidates outside them.

    Returns ``doc_id``, one array for each kind, and ``other``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE), strict=True)) | {"other": CANDIDATE}
    found = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    found = found.select("doc_id", *(_located(F.col("text"), p).alias(k) for k, p in patterns.items()))
    found = found.select("doc_id", "other", *(_checked(k).alias(k) for k in KINDS))
    base = F.concat(*KINDS)
    known = F.filter("other", lambda x: (x["context"] != "") & (F.char_length(x["value"]) >= LEAST_LENGTH))
    apart = F.when((F.size(base) > 0) & (F.size("other") > 0), _apart(known, base)).otherwise(known)
    return found.select("doc_id", *KINDS, apart.alias("other"))


def confident_contexts(found: DataFrame) -> DataFrame:
    """Contexts that lead up to identifiers, with the kind most of their values have and the share of sure ones.

    Seeds score 1 and other values 0 at first.  In each round a context scores the mean over
    its different values, and each value that isn't a seed takes the best score among its
    contexts that have enough support, and the kind of that context.  So values found in one
    context can tell the kind of another that no seed stands in.
    """
    kinds = F.concat(*(_seeds(k, k) for k in KINDS), _seeds("other", None))
    links = found.select(F.explode(kinds).alias("x")).select("x.*").where("context != ''")
    links = cut_lineage(links.groupBy("context", "value").agg(F.max("kind").alias("kind")))
    seeds = links.groupBy("value").agg(F.max("kind").alias("seed"))
    values = seeds.select("value", F.col("seed").alias("kind"), F.col("seed").isNotNull().cast("double").alias("score"))
    for _ in range(ROUNDS):
        contexts = links.select("context", "value").join(values, "value").groupBy("context").agg(
            F.sum("score").alias("support"), F.avg("score").alias("mean"), F.mode("kind", True).alias("kind"),
            F.avg((F.col("score") == 1).cast("double")).alias("sure"),
        )
        contexts = cut_lineage(contexts.where((F.col("support") >= LEAST_SUPPORT) & (F.col("mean") >= LEAST_SCORE)))
        passed = links.withColumnRenamed("kind", "seed").join(contexts.select("context", "mean", "kind"), "context", "left")
        best = passed.groupBy("value").agg(F.max("seed").alias("seed"), F.max(F.struct("mean", "kind")).alias("best"))
        score = F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best.mean", F.lit(0.0)))
        values = best.select("value", F.coalesce("seed", "best.kind").alias("kind"), score.alias("score"))
    return contexts.select("context", "kind", "sure")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored, and null counts as an
    empty text.  Returns ``doc_id``, the number of spans of each fixed format (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), and two sorted arrays of spans (start, rank, end, kind), in characters with
    the end exclusive: ``base`` for the fixed formats and ``found`` for these and what contexts add.

    Contexts add words and groups of words with a digit or an at sign and at least
    ``LEAST_LENGTH`` characters, without the punctuation around them.  A context lies in the
    ``CONTEXT_LENGTH`` characters before a value, and reaches over ``CONTEXT_VALUES`` earlier ones at most.
    """
    located = cut_lineage(base_spans(docs))
    unknown = located.select("doc_id", F.explode("other").alias("x")).select("doc_id", "x.*")
    added = (
        unknown.join(confident_contexts(located), "context")
        .where(F.col("kind").isNotNull() & (~F.col("value").rlike(PLAIN) | (F.col("sure") >= LEAST_SURE)))
        .groupBy("doc_id")
        .agg(F.collect_list(_span({c: F.col(c) for c in ("start", "end")}, F.col("kind"))).alias("added"))
    )
    base = F.array_sort(F.concat(*map(_spans, KINDS)))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in KINDS]
    return (
        located.select("doc_id", *counts, base.alias("base"))
        .join(added, "doc_id", "left")
        .withColumn("found", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"))))
        .drop("added")
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with each sorted span replaced by its kind, as in ``<EMAIL>``.

    A span that starts inside an earlier one is masked with it.
    """

    def masked(part: Column) -> Column:
        """Cut out the text of a part once, since finding a place takes longer in a long text."""
        origin = F.get(part, F.lit(0))["reach"]
        own = F.substring(text, origin + 1, F.element_at(part, -1)["end"] - origin)
        before = lambda cut, x: F.substring(cut, x["reach"] - origin + 1, x["start"] - x["reach"])
        mask = lambda x: F.concat(F.lit("<"), F.upper(x["kind"]), F.lit(">"))
        return _let(own, lambda cut: F.array_join(F.transform(part, lambda x: F.concat(before(cut, x), mask(x))), ""))

    def whole(spans: Column) -> Column:
        reach = _running(F.transform(spans, lambda x: x["end"]), _larger)
        first = lambda reach: F.transform(spans, lambda x, i: x.withField("reach", F.coalesce(F.get(reach, i - 1), F.lit(0))))
        apart = F.filter(_let(reach, first), lambda x: x["start"] >= x["reach"])
        rest = F.substring(text, F.array_max(F.transform(spans, lambda x: x["end"])) + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(_let(apart, _parts), masked), ""), rest)

    return F.when(F.size(spans) > 0, _let(spans, whole)).otherwise(text)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document of the ``documents`` table in ``folder``, as text lists of spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("found").alias("spans")
    )
