"""Withdrawn loads, recovered rows and held files on made-up tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedloom import layout
from feedloom.operators.audit import AUDIT_SCHEMA
from feedloom.plans import auditing, confirmed, repairs
from feedloom.sinks.tables import overwrite_table, read_table
from landing_fixtures import GOLDEN_CONTROL, GOLDEN_DETAIL

PUBLISHED = ", ".join(f"{c} string" for c in layout.PUBLISHED_COLUMNS)
TIMES = [f"2024-01-0{d} 10:00:00.000000" for d in range(1, 6)]


@pytest.fixture
def log(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for db in ("lt_repairs", "te_repairs"):
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
        spark.sql(f"CREATE DATABASE {db} LOCATION '{os.path.join(root, db)}.db'")
    overwrite_table(spark.createDataFrame([], AUDIT_SCHEMA), "te_repairs.audit")
    catalog = spark.createDataFrame([("1.0", "Variables")], "code string, label string")
    return auditing.AuditLog(spark, "te_repairs.audit", catalog, auditing.RunInfo("repair"))


def _history(spark, *rows):
    """Published rows of (employer, load time)."""
    values = [{"CVE_PATRON": p, "fecha_carga": t} for p, t in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in layout.PUBLISHED_COLUMNS) for v in values], PUBLISHED)


def _employers(spark, table):
    return sorted(r["CVE_PATRON"] for r in read_table(spark, table).collect())


def test_lost_rows_come_back_once(spark, log):
    overwrite_table(_history(spark, ("a", "1"), ("a", "1"), ("b", "1"), ("x", "1")), "te_repairs.movtos")

    def line(patron):
        return "|".join(f"\t{patron} " if c == "CVE_PATRON" else " 1" if c == "fecha_carga" else "" for c in layout.PUBLISHED_COLUMNS)

    exports = {"/e/1/p0": "ab", "/e/1/p1": "bbc", "/e/2/p0": "bbaa", "/e/3/p0": ""}
    lines = [(path, i, text) for path, rows in exports.items() for i, text in enumerate(["|".join(layout.PUBLISHED_COLUMNS), *map(line, rows)], 1)]
    frame = spark.createDataFrame(lines, "export_path string, line_no long, line string")
    for _ in range(2):
        repairs.recover_history(spark, frame, "te_repairs.movtos", log)
        assert "".join(_employers(spark, "te_repairs.movtos")) == "aabbbcx"
    assert [r["num_registros"] for r in read_table(spark, "te_repairs.audit").collect()] == [7, 7]


def test_files_are_published_once_their_control_file_confirms_them(spark, log):
    overwrite_table(spark.createDataFrame([], PUBLISHED), "te_repairs.movtos")
    folder = layout.LANDING_FOLDER

    def run(load_ts, **contents):
        names = [f"{n}.txt" for n in contents]
        files = spark.createDataFrame(
            [(folder + n, n, folder, 1, dt.datetime(2024, 1, 1)) for n in names],
            "file_path string, file_name string, folder string, size_bytes long, modified_at timestamp_ntz",
        )
        lines = [(folder + n, i, x) for n, text in zip(names, contents.values()) for i, x in enumerate(text, 1)]
        confirmed.publish_confirmed_files(
            spark, files, spark.createDataFrame(lines, "file_path string, line_no long, line string"), load_ts,
            "lt_repairs.movtos", "te_repairs.published", "te_repairs.held", log,
        )
        counts = read_table(spark, "te_repairs.movtos").groupBy("fecha_carga").count().collect()
        held = {r["file_name"][8:-4]: r["reason"] for r in read_table(spark, "te_repairs.held").collect()}
        return {int(r["fecha_carga"][9]): r["count"] for r in counts}, held

    landed = {"EACEMEX_1": GOLDEN_DETAIL, "EACEMEX_2": GOLDEN_DETAIL[:3], "EACEMEX_3": GOLDEN_DETAIL[:3], "RESUMEN_2": GOLDEN_CONTROL, "RESUMEN_3": ["x"]}
    waiting = {"1": "no_control", "2": "mismatch", "3": "no_count"}
    assert run(TIMES[0], **landed) == ({}, waiting)
    landed["RESUMEN_1"] = GOLDEN_CONTROL
    del waiting["1"]
    assert run(TIMES[1], **landed) == ({2: 8}, waiting)
    assert run(TIMES[2], **landed) == ({2: 8}, waiting)
    # A run that stopped after listing its files, before history had them.
    spark.createDataFrame([("EACEMEX_2.txt", TIMES[3])], confirmed.PUBLISHED_SCHEMA).write.insertInto("te_repairs.published")
    landed["RESUMEN_2"] = [x.replace("9", "3") for x in GOLDEN_CONTROL]
    assert run(TIMES[4], **landed) == ({2: 8, 5: 2}, {"3": "no_count"})
    assert read_table(spark, "te_repairs.audit").where(F.col("des_estatus") == "OK").count() == 4
