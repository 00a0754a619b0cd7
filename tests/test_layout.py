"""The movement-feed preset is self-consistent, and the crosswalk follows its rule table."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.operators.records import with_earlier_offices


def test_detail_layout_is_contiguous_and_keyed_on_the_first_51_characters():
    position = 1
    for field in layout.DETAIL_LAYOUT:
        assert field.start == position
        position += field.length
    assert position - 1 == layout.RECORD_LENGTH
    key_end = sum(f.length for f in layout.DETAIL_LAYOUT[: len(layout.KEY_FIELDS)])
    assert key_end == layout.KEY_LENGTH
    assert layout.KEY_FIELDS == layout.DETAIL_FIELDS[:9]


def test_published_columns():
    assert len(layout.PUBLISHED_COLUMNS) == 24 == len(set(layout.PUBLISHED_COLUMNS))
    assert len(layout.DATA_COLUMNS) == 21
    assert layout.PUBLISHED_COLUMNS[-2:] == ("fecha_carga", "fecha_proceso")


def crosswalk_rule(d, s):
    """The crosswalk as a plain lookup: first matching rule wins, else codes pass through."""
    for rule in layout.OFFICE_CROSSWALK:
        if d == rule.delegation and s in rule.subdelegations:
            return rule.earlier_delegation, rule.earlier_subdelegation or s
    return d, s


codes = st.one_of(st.sampled_from(["39", "40", "15", "11", "16", "54", "56", "57", "01", "06", "58", " 4", "4", ""]), st.none())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=st.lists(st.tuples(codes, codes), min_size=1, max_size=200))
def test_crosswalk_matches_its_rule_table(spark, pairs):
    df = spark.createDataFrame([(i, d, s) for i, (d, s) in enumerate(pairs)], "i int, CVE_DELEGACION string, CVE_SUBDELEGACION string")
    got = [(r[0], r[1], r[2], r[3]) for r in with_earlier_offices(df).orderBy("i").select(
        "CVE_DELEGACION_ANT", "CVE_SUBDELEGACION_ANT", "CVE_DELEG_USUARIO_ANT", "CVE_SUBDEL_USUARIO_ANT").collect()]
    want = [crosswalk_rule(d, s) * 2 for d, s in pairs]
    assert got == want
