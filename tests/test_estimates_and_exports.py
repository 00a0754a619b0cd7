"""Estimates against exact counts; export line tables against Spark's file reader."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedloom.jobs import landing, warehouse
from feedloom.sources.delimited import read_delimited, read_delimited_files
from feedloom.sources.tables import read_table

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_key_estimates_within_five_percent(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    exact = {r["file_name"]: r["distinct_keys"] for r in landing.file_load_summary(spark, folder).collect() if r["records"]}
    estimated = {r["file_name"]: r["estimated_keys"] for r in landing.approx_distinct_keys(spark, folder).collect()}
    assert set(estimated) == set(exact)
    for name, value in exact.items():
        assert abs(estimated[name] - value) <= 0.05 * value


@pytest.mark.parametrize("dataset", DATASETS)
def test_column_profile_estimates_within_five_percent(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    history = read_table(spark, folder, "history_published")
    exact = history.agg(
        *[F.count(c).alias(f"n_{c}") for c in history.columns],
        *[F.count_distinct(c).alias(f"d_{c}") for c in history.columns],
    ).first()
    got = {r["column_name"]: r for r in warehouse.approx_profile_columns(spark, folder).collect()}
    assert list(got) and set(got) == set(history.columns)
    for c in history.columns:
        assert got[c]["non_null"] == exact[f"n_{c}"]
        assert abs(got[c]["estimated_distinct"] - exact[f"d_{c}"]) <= 0.05 * exact[f"d_{c}"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_export_line_table_reads_like_the_files(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    lines = read_table(spark, folder, "export_lines")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_file = {}
    for r in lines.orderBy("export_path", "line_no").collect():
        by_file.setdefault(r["export_path"], []).append(r["line"])
    for i, (path, text) in enumerate(sorted(by_file.items())):
        with open(os.path.join(out, f"part-{i:05d}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(text) + "\n")
    from_files = read_delimited_files(spark, out)
    from_table = read_delimited(lines)
    assert from_table.columns == from_files.columns
    assert sorted(map(tuple, from_table.collect()), key=repr) == sorted(map(tuple, from_files.collect()), key=repr)


def test_column_profile_of_an_empty_frame(spark):
    from feedloom.operators.profiling import approx_profile_columns

    empty = spark.createDataFrame([], "a string, b string")
    got = {r["column_name"]: (r["non_null"], r["estimated_distinct"]) for r in approx_profile_columns(empty).collect()}
    assert got == {"a": (0, 0.0), "b": (0, 0.0)}
