"""Plan shape of the detail load: native expressions only, one shuffle, filters at the scan."""

import os

from feedloom.jobs import landing
from feedloom.operators import profiling


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detail_load_plan(spark, data_root):
    df = landing.load_detail(spark, os.path.join(data_root, "sf0.01"), "2023-05-24 10:00:00")
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    assert "StringStartsWith(file_path,/data/landing/movtos/)" in plan
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "SinglePartition" not in plan


def _jobs():
    from functools import partial

    from feedloom.jobs import audit, cleansing, warehouse

    ts = "2023-05-24 10:00:00"
    return {
        "keep_last": landing.keep_last,
        "latest_across_files": landing.latest_across_files,
        "number_lines": landing.number_lines,
        "file_load_summary": landing.file_load_summary,
        "redelivered_files": landing.redelivered_files,
        "reconcile_control_totals": landing.reconcile_control_totals,
        "late_movements": partial(landing.late_movements, load_ts=ts),
        "cleanse_payment_fields": cleansing.cleanse_payment_fields,
        "audit_table_load": audit.audit_table_load,
        "run_status_summary": audit.run_status_summary,
        "history_reload_duplicates": warehouse.history_reload_duplicates,
        "approx_profile_columns": warehouse.approx_profile_columns,
    }


def test_no_python_and_no_single_task_steps(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for name, job in _jobs().items():
        plan = _plan(job(spark, folder))
        assert "EvalPython" not in plan, name
        assert "SinglePartition" not in plan, name


def test_last_record_filters_limit_before_the_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for job in (landing.keep_last, landing.latest_across_files):
        plan = _plan(job(spark, folder))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_records_are_sorted_by_one_short_key(spark, capsys):
    files = spark.createDataFrame(
        [("/data/landing/movtos/EACEMEX_20230101_1.txt", "EACEMEX_20230101_1.txt", "/data/landing/movtos/", "2023-01-01")],
        "file_path string, file_name string, folder string, modified_at string",
    )
    # Made-up lines: the same key once padded by a tab, once cut short.
    made = [(1, "A1234567\t 1"), (2, "A1234567  1"), (3, "B")]
    lines = spark.createDataFrame(
        [("/data/landing/movtos/EACEMEX_20230101_1.txt", n, text) for n, text in made], "file_path string, line_no long, line string"
    )
    latest = profiling.latest_across_files(files, lines)
    latest.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(_key" in plan
    assert sorted((r["line_no"], r["CVE_PATRON"], r["PERIODO"]) for r in latest.collect()) == [
        (2, "A1234567", "1"), (3, "B", None)]
