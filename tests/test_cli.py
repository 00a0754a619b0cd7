"""The command line runs registered jobs over a folder of Parquet tables."""

import os
import tempfile

from feedloom import cli


def test_every_job_is_reachable():
    jobs = cli.available_jobs()
    assert {"load_detail", "run_status_summary", "cleanse_payment_fields", "history_counts_by_cutoff"} <= set(jobs)


def test_run_writes_the_job_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "runs")
    cli.main(["run", "run_status_summary", "--tables", os.path.join(data_root, "sf0.01"), "--out", out])
    assert spark.read.parquet(out).count() > 0
    out2 = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "detail")
    cli.main(["run", "load_detail", "--tables", os.path.join(data_root, "sf0.001"), "--out", out2,
              "--param", "load_ts=2023-05-24 10:00:00"])
    assert len(spark.read.parquet(out2).columns) == 24
