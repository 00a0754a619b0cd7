"""Command line: load a landing folder, or run a job over a folder of Parquet tables.

    spark-submit feedloom/cli.py load-folder --landing /data/landing/movtos/ \
        --staging lt_recaudo.carga_movtos --totals te_recaudo.cifras_control \
        --audit te_recaudo.cifras_auditoria --catalog /warehouse/raw/error_catalog.parquet

    spark-submit feedloom/cli.py run run_status_summary --tables /warehouse/raw --out /reports/runs

The session comes from spark-submit's configuration; ``spark.checkpoint.dir`` must name a
folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from feedloom.jobs import audit, cleansing, landing, warehouse
from feedloom.plans import auditing, folder

JOB_MODULES = (landing, cleansing, audit, warehouse)


def available_jobs() -> dict:
    """Every job of ``feedloom.jobs``: name -> function of (spark, folder, ...)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def _load_folder(spark: SparkSession, args) -> None:
    catalog = spark.read.parquet(args.catalog)
    run = auditing.RunInfo(process_name=args.process, source_name=args.source)
    log = auditing.AuditLog(spark, args.audit, catalog, run, enabled=not args.no_audit)
    target = folder.FolderLoad(
        staging=args.staging,
        totals=args.totals,
        audit_table=args.audit,
        folder=args.landing,
        line_cap=args.line_cap,
        encoding=args.encoding,
    )
    load_ts = args.load_ts or dt.datetime.now()
    rows = folder.load_text_folder(spark, target, load_ts, log)
    print(f"published {rows.count()} rows to {target.staging} and {target.history}")


def _run_job(spark: SparkSession, args) -> None:
    jobs = available_jobs()
    if args.job not in jobs:
        raise SystemExit(f"unknown job {args.job}; known: {', '.join(sorted(jobs))}")
    kinds = inspect.signature(jobs[args.job]).parameters
    params = dict(p.split("=", 1) for p in args.param)
    params = {k: int(v) if k in kinds and "int" in str(kinds[k].annotation) else v for k, v in params.items()}
    result = jobs[args.job](spark, args.tables, **params)
    result.write.mode("errorifexists").parquet(args.out)
    print(f"wrote {args.job} to {args.out}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="feedloom")
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load-folder", help="load a landing folder of text files")
    load.add_argument("--landing", required=True, help="landing folder, with trailing '/'")
    load.add_argument("--staging", required=True, help="staging table <db>.<table>; history is 'te' + name[2:]")
    load.add_argument("--totals", required=True, help="control totals table")
    load.add_argument("--audit", required=True, help="audit log table")
    load.add_argument("--catalog", required=True, help="Parquet error catalogue (code, label)")
    load.add_argument("--load-ts", default=None, help="batch load time, ISO text; default now")
    load.add_argument("--line-cap", type=int, default=None, help="trial cap of non-blank lines per file")
    load.add_argument("--encoding", default=None, help="character set of the files when not UTF-8")
    load.add_argument("--process", default="carga_movtos")
    load.add_argument("--source", default="cobranza")
    load.add_argument("--no-audit", action="store_true", help="switch auditing off")

    run = sub.add_parser("run", help="run a job over a folder of Parquet tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="new Parquet folder for the result")
    run.add_argument("--param", action="append", default=[], help="extra job parameter name=value")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"feedloom {args.command}").getOrCreate()
    if args.command == "load-folder":
        _load_folder(spark, args)
    else:
        _run_job(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
