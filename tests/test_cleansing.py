"""Cleansing expressions on hand-worked vectors, odd values included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedloom.functions import cleansing as C


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


def test_trim_spaces_keeps_tabs(spark):
    assert apply(spark, C.trim_spaces, ["  a b ", "\ta ", "   ", None]) == ["a b", "\ta", "", None]


def test_scrub_text(spark):
    got = apply(spark, C.scrub_text, [" A$B_C ", "X     ????Y", "X$$$__??@??Y", "yyyy?mmdd", "{a}", None, "a" * 40000])
    assert got[:6] == ["A B C", "XY", "XY", "", "{a", None]
    assert len(got[6]) == 32767


def test_remove_commas_and_token(spark):
    assert apply(spark, C.remove_commas, ["1,234,5", None]) == ["12345", None]
    assert apply(spark, C.remove_token, ["03531203534", "0035353", None]) == ["124", "053", None]


def test_missing_markers(spark):
    ids = apply(spark, C.default_missing_id, [None, "Null", "None", " " * 4, " " * 8, " " * 11, "", " " * 5, "NULL", "123"])
    assert ids == ["9" * 15] * 6 + ["", " " * 5, "NULL", "123"]
    folios = apply(spark, C.default_missing_folio, [None, "Null", "None", "", " " * 8, " " * 4, "A1234567"])
    assert folios == ["0"] * 5 + [" " * 4, "A1234567"]
    dates = apply(spark, C.default_missing_date, [None, "", "00000000", " " * 8, "20230230"])
    assert dates == ["99991231"] * 4 + ["20230230"]


def test_invalid_dates(spark):
    values = ["20230524", "2023-05-24", "24/05/2023", "20230230", "abc", "May 2023", None, "2023524", " 20230524"]
    assert apply(spark, C.default_invalid_date, values) == values[:3] + ["19000101"] * 6


@pytest.mark.parametrize("scale,expected", [(1, "1234.5"), (2, "123.45"), (5, "0.12345"), (6, "0.012345")])
def test_implied_decimal(spark, scale, expected):
    got = apply(spark, lambda c: C.implied_decimal(c, scale), ["0012345", "x", None, "", " 1", "1.2.3"])
    assert got[0] == Decimal(expected)
    assert got[1:] == [None] * 5


def test_implied_decimal_keeps_fractions_exact(spark):
    assert apply(spark, lambda c: C.implied_decimal(c, 2), ["12.5", "-3"]) == [Decimal("0.125"), Decimal("-0.03")]


def test_decode_base62(spark):
    got = apply(spark, C.decode_base62, ["000", "00A", "010", "1Az", "zzz", "1-2", "1", None, "zzzz"])
    assert got == [Decimal(v) for v in ("0.00", "0.10", "0.62", "45.25", "2383.27", "0.00", "0.00", "0.00", "2383.27")]


def test_digits_or_zero(spark):
    got = apply(spark, C.digits_or_zero, ["007", "½", "١٢٣", "12.5", "-3", " 12", "", None, "12\n", "三"])
    assert got == ["007", "½", "١٢٣", "0", "0", "0", "0", None, "0", "0"]


def test_recode_and_prefix(spark):
    assert apply(spark, C.recode_value, ["0", "00", " 0", None, "5"]) == ["99", "00", " 0", None, "5"]
    assert apply(spark, C.add_prefix, ["2023", None, " x"]) == ["RSUA2023", None, "RSUA x"]


def test_normalize_name(spark):
    got = apply(spark, C.normalize_name, ["Año Crédito.TXT", None, "A  B", "Ça Über Ñandú Øre"])
    assert got == ["ano_credito.txt", None, "a__b", "ca_uber_nandu_øre"]


def test_extract_between(spark):
    got = apply(spark, C.extract_between, ["('refused', '[5.0]')", "a['x']b", "a[x[y]", "a[x", "abc", None])
    assert got == ["5.0", "x", "x", "x", None, None]
