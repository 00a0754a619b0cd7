"""Busiest and active employers on made-up history rows."""

import os
import tempfile

from feedloom.operators import employers
from feedloom.sinks.tables import read_table

SCHEMA = "CVE_PATRON string, ANIO_CORTE string, MES_CORTE string"


def test_busiest_employers_by_month(spark):
    rows = [("B", "2023", "01")] * 3 + [("A", "2023", "01")] * 3 + [("C", "2023", "01"), (None, "2023", "01")]
    rows += [("A", None, "x")] * 2 + [(None, None, "x")] * 2 + [(None, "2024", None)]
    got = employers.busiest_employers(spark.createDataFrame(rows, SCHEMA), top=2).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("2023", "01", 1, "A", 3, 0.375), ("2023", "01", 2, "B", 3, 0.375), (None, "x", 1, "A", 2, 0.5),
    ], key=str)


def test_spans_are_answered_from_sketches_that_loads_add_to(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS te_sketches LOCATION '{os.path.join(root, 'te_sketches.db')}'")
    table = "te_sketches.employers"
    loads = [
        [(f"P{i}", "2022", "12") for i in range(3000)] + [(None, "2022", "12"), ("P", "2022", "13"), ("P", None, "01"), ("P", "22", "01")],
        [(f"P{i}", "2022", "12") for i in range(2000, 4000)] + [(f"P{i}", "2023", "11") for i in range(3500, 5000)],
        [(f"Q{i}", "2023", "12") for i in range(10)],
    ]
    for rows in [*loads, loads[1]]:  # the last is added again after a stop
        employers.add_to_sketches(spark, spark.createDataFrame(rows, SCHEMA), table)

    def active(span):
        found = employers.active_employers(read_table(spark, table), span).collect()
        return {(r["ANIO_CORTE"], r["MES_CORTE"]): r["estimated_employers"] for r in found}

    # December 2022 is out of the twelve months up to December 2023, but not of thirteen.
    wanted = {1: (4000, 1500, 10), 12: (4000, 5000, 1510), 13: (4000, 5000, 5010)}
    for span, counts in wanted.items():
        got = active(span)
        assert list(sorted(got)) == [("2022", "12"), ("2023", "11"), ("2023", "12")]
        assert all(abs(got[m] - n) <= 0.05 * n for m, n in zip(sorted(got), counts))
