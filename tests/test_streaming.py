"""Streaming a landing folder of text files: same rows as a batch load, each file once."""

import datetime as dt
import glob
import operator
import os
import tempfile

from pyspark.sql import functions as F

from feedloom.operators.audit import AUDIT_SCHEMA
from feedloom.plans import auditing
from feedloom.plans.detail import load_detail
from feedloom.sinks import tables


def _write(folder, name, lines, when):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (when, when))


def test_counts_and_audit_ids_go_on_without_reading_old_files_again(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/a b"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS te_running LOCATION '{root}'")
    tables.overwrite_table(spark.range(5).coalesce(1), "te_running.grown")
    rows = tables.RunningFigure(F.count(F.lit(1)), operator.add)
    assert rows.of(spark, "te_running.grown") == 5
    for file in glob.glob(f"{root}/grown/part-*"):  # spoilt on purpose: reading it again would fail
        with open(file, "r+b") as f:
            f.truncate(4)
    for file in glob.glob(f"{root}/grown/.part-*.crc"):
        os.remove(file)
    tables.append_rows(spark.range(7), "te_running.grown")
    assert rows.of(spark, "te_running.grown") == rows.of(spark, "te_running.grown") == 12
    tables.overwrite_table(spark.range(3), "te_running.grown")
    assert rows.of(spark, "te_running.grown") == 3

    start = spark.createDataFrame([], f"audit_id bigint, {AUDIT_SCHEMA.split(',', 1)[1]}")
    tables.overwrite_table(start, "te_running.log")
    catalog = spark.createDataFrame([("1.0", "Variables")], "code string, label string")
    logs = [auditing.AuditLog(spark, "te_running.log", catalog, auditing.RunInfo("stream")) for _ in range(2)]
    for n in range(6):
        logs[n % 2].step("history", "te_running.grown", auditing.now(), row_count=n)
    got = tables.read_table(spark, "te_running.log").orderBy("audit_id").collect()
    assert [(r["audit_id"], r["num_registros"]) for r in got] == [(n + 1, n) for n in range(6)]
