"""Audit streams over made-up logs that stop and go on."""

import datetime as dt
import os
import tempfile

import pytest

from feedloom.operators.audit import AUDIT_SCHEMA
from feedloom.plans.auditing import STEP_SCHEMA
from feedloom.sinks.tables import overwrite_table, read_table
from feedloom.streaming import audit


@pytest.fixture
def root(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql("DROP DATABASE IF EXISTS te_streams CASCADE")
    spark.sql(f"CREATE DATABASE te_streams LOCATION '{path}/te_streams.db'")
    return path


def _at(hours):
    return dt.datetime(2024, 5, 31) + dt.timedelta(hours=hours)


def _log(spark, folder, *steps):
    """One more arrival of audit rows (table, layer, status, run, end), in hours."""
    columns = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
    rows = [
        {"audit_id": i, "nom_tabla": t, "des_capa": c, "des_estatus": s, "fec_inicio": _at(r), "fec_proceso_fin": _at(e), "fec_fin": _at(e)}
        for i, (t, c, s, r, e) in enumerate(steps)
    ]
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stuck_loads_are_reported_in_time_and_withdrawn(spark, root):
    source = os.path.join(root, "log")

    def report():
        audit.stream_stuck_loads(
            spark, source, "te_streams.runs", "te_streams.stuck", os.path.join(root, "checkpoint")
        ).awaitTermination()
        rows = read_table(spark, "te_streams.stuck").collect()
        return {(r["nom_tabla"], r["fec_inicio"], r["promoted_at"]) for r in rows}

    _log(spark, source, ("a", "lt", "OK", 0, 1), ("b", "lt", "OK", 1, 2), ("b", "te", "ERROR", 1, 3), ("c", "te", "OK", 0, 12))
    assert report() == set()  # the log hasn't passed 12 hours
    _log(spark, source, ("d", "la", "ERROR", 12, 13), ("d", "lt", "ERROR", 0, 1))
    assert report() == {("a", _at(0), None)}
    _log(spark, source, ("b", "te", "OK", 1, 14), ("e", "lt", "OK", 30, 31))
    assert report() == {("a", _at(0), None), ("b", _at(1), _at(14))}
    # A late row: history was reached just in time.
    _log(spark, source, ("a", "te", "OK", 0, 12), ("a", "te", "OK", 0, 40))
    assert report() == {("b", _at(1), _at(14))}


def test_steps_are_audited_once_in_the_audit_table(spark, root):
    source, checkpoint = os.path.join(root, "steps"), os.path.join(root, "checkpoint")
    catalog = spark.createDataFrame([("0", ""), ("1.0", "Variables")], "code string, label string")
    earlier = [7] + [None] * 18
    overwrite_table(spark.createDataFrame([tuple(earlier)], AUDIT_SCHEMA), "te_streams.audit")

    def run(*steps):
        rows = [(i, _at(0), _at(i), _at(i + 1), "p", table, "d", "s", "u", None, error) for i, table, error in steps]
        if rows:
            spark.createDataFrame(rows, STEP_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        audit.stream_step_audit(spark, source, catalog, "te_streams.audit", checkpoint).awaitTermination()

    run((1, "lt_x.t", None), (2, None, "bad"), (3, "other.t", None))
    run((4, "te_x.t", None))
    run()
    run((5, "other.t", None))  # nothing to audit
    run((6, "lt_x.t", "worse"))
    logged = read_table(spark, "te_streams.audit").collect()
    assert sorted(r["audit_id"] for r in logged) == [7, 8, 9, 10, 11]
    found = audit.audited_steps(spark, "te_streams.audit", checkpoint).collect()
    assert sorted((r["step_id"], r["des_capa"], r["des_estatus"]) for r in found) == [
        (1, "lt", "OK"), (2, "la", "ERROR"), (4, "te", "OK"), (6, "lt", "ERROR")
    ]
