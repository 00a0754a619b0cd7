"""Overlaps, fallbacks and sessions on made-up logs that hit the edges of times and spans."""

import datetime as dt
import itertools
import random

import pytest

from feedloom.operators import timelines

SCHEMA = (
    "audit_id long, nom_tabla string, des_capa string, des_estatus string, fec_inicio timestamp_ntz, "
    "fec_proceso_inicio timestamp_ntz, fec_proceso_fin timestamp_ntz, num_registros long"
)


def _at(seconds):
    return dt.datetime(2024, 3, 30, 22) + dt.timedelta(seconds=seconds)


def _log(spark, steps):
    """Steps of (table, layer, status, run, start, end), in seconds."""
    rows = [(i, t, c, s, _at(r), _at(a), _at(b), i * 10) for i, (t, c, s, r, a, b) in enumerate(steps)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def steps():
    """Runs from seconds to days long, many with equal times, around midnight and hours' ends."""
    draw = random.Random(4)
    made = []
    for run in range(250):
        start = draw.choice([draw.randrange(0, 200_000), 3600 * draw.randrange(0, 50)])
        end = start + draw.choice([0, 1, 60, 1800, 3600, 100_000 if run % 40 == 0 else 5])
        table, status = draw.choice("abb"), draw.choice(["OK", "OK", "ERROR"])
        made += [(table, layer, status, run, start, end) for layer in draw.choice([("lt",), ("lt", "te"), ("la",)])]
    return made + made[:20] + [("b", "lt", "ERROR", 250, -5, -1)]


def test_overlaps_match_all_pairs(spark, steps):
    runs = {}
    for table, layer, _, run, start, end in steps:
        if layer != "la":
            a, b = runs.get((table, run), (start, end))
            runs[table, run] = min(a, start), max(b, end)
    want = {
        (t, _at(r), _at(q), _at(max(a, c)), _at(min(b, d)))
        for ((t, r), (a, b)), ((u, q), (c, d)) in itertools.permutations(runs.items(), 2)
        if t == u and r < q and max(a, c) < min(b, d)
    }
    got = [tuple(r) for r in timelines.overlapping_runs(_log(spark, steps)).collect()]
    assert len(want) > 50 and set(got) == want and len(got) == len(want)


def test_last_good_step_matches_a_scan(spark, steps):
    want = {}
    for i, (table, layer, status, _, start, _) in enumerate(steps):
        if status == "ERROR":
            good = [(e, j) for j, (t, c, s, _, _, e) in enumerate(steps) if (t, c, s) == (table, layer, "OK") and e <= start]
            want[i] = max(good)[1] if good else None
    rows = timelines.last_good_steps(_log(spark, steps)).collect()
    assert {r["audit_id"]: r["good_audit_id"] for r in rows} == want and len(rows) == len(want)
    assert None in want.values()
    assert all(r["good_rows"] == (None if r["good_audit_id"] is None else 10 * r["good_audit_id"]) for r in rows)


def test_sessions_end_after_more_than_the_gap(spark):
    steps = [
        ("a", "lt", "OK", 0, 0, 9000), ("b", "lt", "ERROR", 1, 10, 20), ("a", "te", "OK", 0, 9000, 9100),
        ("c", "la", "ERROR", 2, 10_900, 10_800),  # exactly the gap later, and its end is before its start
        ("a", "lt", "OK", 3, 12_701, 12_701), ("a", "lt", "OK", 4, 12_701, 12_702), ("a", "lt", "OK", 4, 12_701, 12_702),
        ("a", "lt", "OK", 5, 90_000, 90_001),
    ]
    got = sorted(tuple(r) for r in timelines.load_sessions(_log(spark, steps)).collect())
    assert got == [
        (_at(0), _at(10_900), 3, ["a", "b", "c"], 2), (_at(12_701), _at(12_702), 2, ["a"], 0), (_at(90_000), _at(90_001), 1, ["a"], 0)
    ]


def test_empty_log(spark):
    empty = _log(spark, [("a", "lt", "OK", 0, 0, 1)]).limit(0)
    for report in (timelines.overlapping_runs, timelines.last_good_steps, timelines.load_sessions):
        assert report(empty).count() == 0
