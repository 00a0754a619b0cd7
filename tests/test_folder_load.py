"""A whole real landing folder loaded end to end into staging, history, totals and audit tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedloom import LoadError, layout
from feedloom.functions.cleansing import implied_decimal
from feedloom.plans import auditing, folder
from feedloom.sinks import tables
from feedloom.sources.delimited import read_delimited
from landing_fixtures import GOLDEN_CONTROL, GOLDEN_DETAIL

AUDIT_SCHEMA = (
    "audit_id bigint, id_proceso int, nom_grupo string, nom_tabla string, nom_fuente string, nom_proceso string, "
    "des_proceso string, des_capa string, nom_usuario string, fec_inicio timestamp_ntz, fec_fin timestamp_ntz, "
    "fec_proceso_inicio timestamp_ntz, fec_proceso_fin timestamp_ntz, num_registros bigint, num_error int, "
    "des_error string, num_advertencia int, des_advertencia string, des_estatus string"
)
TOTALS_SCHEMA = "file_name string, declared_rows string, spare_1 string, spare_2 string, spare_3 string, load_time string, process_time string"


def _tables(spark, root):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS lt_folder LOCATION '{root}/lt_folder.db'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS te_folder LOCATION '{root}/te_folder.db'")
    spark.sql("DROP TABLE IF EXISTS lt_folder.carga")
    published = ", ".join(f"{c} string" for c in layout.PUBLISHED_COLUMNS)
    tables.overwrite_table(spark.createDataFrame([], published), "te_folder.carga")
    tables.overwrite_table(spark.createDataFrame([], TOTALS_SCHEMA), "te_folder.totales")
    tables.overwrite_table(spark.createDataFrame([], AUDIT_SCHEMA), "te_folder.auditoria")
    catalog = spark.createDataFrame([("3.2", "Ingest"), ("1.0", "Variables")], "code string, label string")
    log = auditing.AuditLog(spark, "te_folder.auditoria", catalog, auditing.RunInfo("carga"))
    return log


def test_real_folder_loads_end_to_end(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing") + "/"
    os.makedirs(os.path.join(landing, "procesados"))
    # made-up deliveries: two detail files, a control file, a zero-byte control file, ignored names
    contents = {
        "EACEMEX_20230524_1.txt": GOLDEN_DETAIL,
        "EACEMEX_20230524_2.TXT": GOLDEN_DETAIL[:3],
        "RESUMEN_20230524_1.txt": GOLDEN_CONTROL,
        "RESUMEN_20230524_2.txt": None,
        "EACEMEX_20230524_3.csv": GOLDEN_DETAIL,
        "procesados/EACEMEX_20230524_4.txt": GOLDEN_DETAIL,
    }
    for name, text in contents.items():
        with open(landing + name, "w") as fh:
            if text is not None:
                fh.write("\n".join(text) + "\n")
    log = _tables(spark, root)
    target = folder.FolderLoad(staging="lt_folder.carga", totals="te_folder.totales", folder=landing)
    got = folder.load_text_folder(spark, target, "2023-05-24 10:00:00", log)
    assert got.count() == 8 + 2
    assert tables.read_table(spark, "te_folder.carga").count() == 10
    totals = {r["file_name"]: r["declared_rows"] for r in tables.read_table(spark, "te_folder.totales").collect()}
    assert totals == {"RESUMEN_20230524_1.txt": "9", "RESUMEN_20230524_2.txt": ""}
    audit = tables.read_table(spark, "te_folder.auditoria").collect()
    assert sorted(r["des_capa"] for r in audit) == ["lt", "te", "te"]
    assert all(r["des_estatus"] == "OK" for r in audit)


def test_empty_real_folder_fails_with_ingest_code(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "empty") + "/"
    os.makedirs(landing)
    with open(landing + "notes.csv", "w") as fh:
        fh.write("x\n")
    log = _tables(spark, root)
    target = folder.FolderLoad(staging="lt_folder.carga", totals="te_folder.totales", folder=landing)
    with pytest.raises(LoadError) as err:
        folder.load_text_folder(spark, target, "2023-05-24 10:00:00", log)
    assert err.value.code == "3.2"
    failures = tables.read_table(spark, "te_folder.auditoria").where(F.col("des_capa") == "la").collect()
    assert len(failures) == 1 and failures[0]["num_error"] == 3


def _landing(root, name, files):
    """Made-up deliveries in a new folder."""
    landing = os.path.join(root, name) + "/"
    os.makedirs(landing)
    for file, text in files.items():
        with open(landing + file, "w") as fh:
            fh.write("\n".join(text) + "\n")
    return landing


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("123",), ("123\r",), ("1" * 28,), ("-5.5",)], "amount string")
    got = [r[0] for r in rows.select(implied_decimal(F.col("amount"), 2).cast("string")).collect()]
    assert got == ["1.230000000000", None, "1" * 26 + ".110000000000", "-0.055000000000"]


def test_lines_without_a_header_are_all_data(spark):
    lines = [("f", 1, "a||'x"), ("f", 2, '"b|c"|  d |e|extra'), ("f", 3, " \t"), ("f", 4, "a||'x")]
    rows = read_delimited(spark.createDataFrame(lines, "export_path string, line_no long, line string"), header=False)
    assert rows.columns == ["_c0", "_c1", "_c2"]
    assert sorted(map(tuple, rows.collect())) == [("a", None, "'x"), ("a", None, "'x"), ("b|c", "  d ", "e")]
