"""Cleansing expressions against plain-Python statements of their rules, on random text.

Each test draws a few hundred strings from an alphabet rich in the characters the rules
care about, and compares one Spark pass with the Python rule value by value.
"""

import datetime as dt
import unicodedata
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.functions import cleansing as C

ALPHABET = " $_\\|,\"}@?yYmd0123456789.-+/[]()'abzAZ\tñÁé½٣"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=1, max_size=300)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def spark_values(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


def scrub_rule(s):
    if s is None:
        return None
    s = s[:32767]
    s = s.replace("$", " ").replace("_", " ")
    for ch in "\\|,\"}@":
        s = s.replace(ch, "")
    s = s.replace("     ????", "").replace("?", "").replace("yyyymmdd", "")
    return s.strip(" ")


def date_rule(s):
    if s is None:
        return "19000101"
    import re

    for shape, fmt in ((r"\d{8}", "%Y%m%d"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(shape, s, flags=re.ASCII):
            try:
                dt.datetime.strptime(s, fmt)
                return s
            except ValueError:
                pass
    return "19000101"


def decimal_rule(s, scale):
    import re

    if s is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    try:
        return Decimal(s) / (Decimal(10) ** scale)
    except InvalidOperation:
        return None


def base62_rule(s):
    digits = C.BASE62_DIGITS
    if s is None or len(s) < 3 or any(ch not in digits for ch in s[:3]):
        return Decimal("0.00")
    value = 3844 * digits.index(s[0]) + 62 * digits.index(s[1]) + digits.index(s[2])
    return (Decimal(value) / 100).quantize(Decimal("0.01"))


def digits_rule(s):
    if s is None:
        return None
    return s if s and all(unicodedata.category(ch).startswith("N") for ch in s) else "0"


def between_rule(s, start="[", end="]"):
    if s is None or start not in s:
        return None
    tail = s[s.index(start) + 1:]
    for mark in (start, end):
        tail = tail.split(mark, 1)[0]
    return tail.replace("'", "")


@SETTINGS
@given(values=texts)
def test_scrub_text_rule(spark, values):
    assert spark_values(spark, C.scrub_text, values) == [scrub_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.from_regex(r"\A[0-9/\-]{8,10}\Z"), st.text(alphabet="0123456789-/ab", max_size=11)), max_size=300))
def test_invalid_date_rule(spark, values):
    assert spark_values(spark, C.default_invalid_date, values) == [date_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.from_regex(r"\A[+-]?[0-9]{0,12}(\.[0-9]{0,3})?\Z"), st.text(alphabet="0123456789.+- x", max_size=8)), max_size=300))
def test_implied_decimal_rule(spark, values):
    got = spark_values(spark, lambda c: C.implied_decimal(c, 2), values)
    assert got == [decimal_rule(v, 2) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet=C.BASE62_DIGITS + "-_ ", max_size=5)), max_size=300))
def test_base62_rule(spark, values):
    assert spark_values(spark, C.decode_base62, values) == [base62_rule(v) for v in values]


@SETTINGS
@given(values=texts)
def test_digits_rule(spark, values):
    assert spark_values(spark, C.digits_or_zero, values) == [digits_rule(v) for v in values]


@SETTINGS
@given(values=texts)
def test_extract_between_rule(spark, values):
    assert spark_values(spark, C.extract_between, values) == [between_rule(v) for v in values]
    assert spark_values(spark, lambda c: C.extract_between(c, "(", ","), values) == [between_rule(v, "(", ",") for v in values]
