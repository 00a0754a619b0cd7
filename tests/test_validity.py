"""Versions of made-up movements as loads come in."""

import os
import tempfile

import pytest

from feedloom import LoadError, layout
from feedloom.plans import validity

SCHEMA = ", ".join(f"{c} string" for c in layout.PUBLISHED_COLUMNS)


def _load(spark, day, **users):
    """A load with one movement for each employer, captured by the given user."""
    time = f"2024-01-0{day} 10:00:00.000000"
    values = [{"CVE_PATRON": p, "PERIODO": f"20230{len(p)}", "USUARIO": u, "fecha_carga": time} for p, u in users.items()]
    return spark.createDataFrame([tuple(v.get(c) for c in layout.PUBLISHED_COLUMNS) for v in values], SCHEMA)


def _periods(versions):
    return sorted((r["CVE_PATRON"], int(r["valid_from"][9]), r["valid_to"] and int(r["valid_to"][9]), r["USUARIO"]) for r in versions.collect())


def test_versions_follow_the_loads(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS te_versions LOCATION '{os.path.join(root, 'te_versions.db')}'")
    table = "te_versions.movtos"
    first = _load(spark, 1, A="ana", BB="ana").union(_load(spark, 2, A="ana", BB="eva")).union(_load(spark, 2, BB="bea"))
    validity.merge_versions(spark, table, first)
    third = _load(spark, 3, A="eva", C=None)
    validity.merge_versions(spark, table, third)
    want = [("A", 1, 3, "ana"), ("A", 3, None, "eva"), ("BB", 1, 2, "ana"), ("BB", 2, None, "eva"), ("C", 3, None, None)]
    assert _periods(validity.merge_versions(spark, table, third)) == want
    # A value that returns begins a new version; the same value doesn't.
    found = validity.merge_versions(spark, table, _load(spark, 4, A="ana", BB="eva", C=None))
    want[1:2] = [("A", 3, 4, "eva"), ("A", 4, None, "ana")]
    assert _periods(found) == want
    with pytest.raises(LoadError):
        validity.merge_versions(spark, table, _load(spark, 2, A="late"))
    assert _periods(spark.table(table)) == want
    assert _periods(validity.as_of(found, "2024-01-03 10:00:00.000000")) == [want[1], want[4], want[5]]
