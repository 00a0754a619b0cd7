"""Last-record and numbering operators against brute force on random small landing areas."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedloom.operators import numbering, records
from feedloom.sources.landing import read_lines
from landing_fixtures import landing

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up lines: keys drawn from a tiny set so they repeat, with padding, blanks and short lines.
key_part = st.sampled_from(["A0000001", "  A00001", "A00001  ", "B0000002", ""])
line = st.one_of(
    st.builds(lambda k, tail, cut: (k.ljust(8) + "10202304000000001" + "2023-05-02012023-05-033911" + tail)[:cut],
              key_part, st.sampled_from(["0709USER1   08:00:00", "4058USER2   07:00:00", "x" * 30]),
              st.sampled_from([71, 60, 51, 40, 200])),
    st.sampled_from(["", "   ", "\t", " x"]),
)
areas = st.dictionaries(st.sampled_from(["EACEMEX_20230524_1.txt", "EACEMEX_20230601_2.txt", "EACEMEX_2023.txt"]),
                        st.lists(line, min_size=0, max_size=40), min_size=1, max_size=3)


def brute_last(area):
    kept = set()
    for name, lines in area.items():
        last = {}
        for no, text in enumerate(lines, start=1):
            if text.strip(" "):
                last[text[:51]] = no
        kept |= {(name, no) for no in last.values()}
    return kept


def brute_ranks(area):
    ranks = set()
    for name, lines in area.items():
        rank = 0
        for no, text in enumerate(lines, start=1):
            if text.strip(" "):
                rank += 1
                ranks.add((name, no, rank))
    return ranks


@SETTINGS
@given(area=areas)
def test_keep_last_lines_matches_brute_force(spark, area):
    files, lines = landing(spark, area)
    got = records.keep_last_lines(read_lines(files, lines))
    assert {(r["file_name"], r["line_no"]) for r in got.collect()} == brute_last(area)


@SETTINGS
@given(area=areas, block=st.sampled_from([1, 3, 16]))
def test_number_lines_matches_brute_force(spark, area, block):
    files, lines = landing(spark, area)
    got = numbering.number_lines(read_lines(files, lines), block)
    assert {(r["file_name"], r["line_no"], r["record_no"]) for r in got.collect()} == brute_ranks(area)
