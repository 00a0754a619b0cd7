"""Audit rows, error classification and audit-log reports on made-up steps."""

import datetime as dt

from feedloom.operators.audit import audit_failure, audit_table_load, classify_errors
from feedloom.operators.audit_log import pending_promotions, run_status_summary

STEP_SCHEMA = (
    "step_id bigint, run_started_at timestamp_ntz, step_started_at timestamp_ntz, step_ended_at timestamp_ntz, "
    "process_name string, table_name string, step_description string, source_name string, user_name string, "
    "error_code string, error_text string"
)
T = dt.datetime(2024, 1, 1, 8)


def _catalog(spark):
    return spark.createDataFrame([("0", ""), ("5.0", "Connection error"), ("1.0", "Variables")], "code string, label string")


def _steps(spark):
    # made-up step outcomes, errors included
    rows = [
        (1, T, T, T, "proc", "lt_x.carga", "staging", "cobranza", "u", None, None),
        (2, T, T, None, "proc", "te_x.carga", "history", "cobranza ", "u", "5.0", "('refused', '[5.0]')"),
        (3, T, T, T, "proc", None, "read files", "cobranza", "u", "3.2", "disk full " + "z" * 300),
        (4, T, T, T, "proc", "other.carga", "other", "cobranza", "u", None, ""),
        (5, T, T, T, "proc", "nodot", "other", "cobranza", "u", "X", "boom"),
    ]
    return spark.createDataFrame(rows, STEP_SCHEMA)


def test_classify_errors(spark):
    got = {r["step_id"]: (r["error_id"], r["message"], r["label"]) for r in classify_errors(_steps(spark), _catalog(spark)).collect()}
    assert got[2] == ("5.0", "refused", "Connection error")
    assert got[3][0] == "0" and got[3][1].startswith("disk full") and got[3][2] == ""
    assert got[5] == ("0", "boom", "")
    assert set(got) == {2, 3, 5}


def test_table_and_failure_audit_rows(spark):
    rows = {r["step_id"]: r for r in audit_table_load(_steps(spark), _catalog(spark), {"te_x.carga": 42}).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["des_capa"], rows[1]["nom_tabla"], rows[1]["nom_proceso"], rows[1]["des_estatus"]) == ("lt", "carga", "proc-carga", "OK")
    assert rows[1]["num_registros"] is None and rows[2]["num_registros"] == 42
    assert rows[2]["des_error"] == "Connection error-('refused', '[5.0]')" and rows[2]["num_error"] == 5
    assert len(rows[1]["nom_grupo"]) == 32 and rows[1]["nom_grupo"] != rows[2]["nom_grupo"]
    fail = audit_failure(_steps(spark), _catalog(spark)).collect()
    assert len(fail) == 1
    f = fail[0]
    assert (f["des_capa"], f["nom_tabla"], f["des_proceso"], f["num_registros"], f["num_error"]) == ("la", "proc", "read files", 0, 3)
    assert len(f["des_error"]) == 149 and f["des_error"].startswith("-disk full")


AUDIT_SCHEMA = (
    "audit_id bigint, nom_tabla string, fec_inicio timestamp_ntz, des_capa string, des_estatus string, "
    "fec_proceso_fin timestamp_ntz, num_registros bigint, nom_grupo string, fec_fin timestamp_ntz"
)


def test_runs_and_pending_promotions(spark):
    r1, r2, r3 = T, T + dt.timedelta(days=1), T + dt.timedelta(days=2)
    # made-up audit rows: a complete run, a run that stopped after staging (logged twice), a failed run
    rows = [
        (1, "t", r1, "lt", "OK", r1, 10, "g1", r1), (2, "t", r1, "te", "OK", r1, 30, "g2", r1),
        (3, "t", r2, "lt", "OK", r2, 11, "g3", r2), (4, "t", r2, "lt", "OK", r2, 11, "g4", r3),
        (5, "t", r3, "lt", "OK", r3, 12, "g5", r3), (6, "t", r3, "te", "ERROR", r3, None, "g6", r3),
    ]
    audit = spark.createDataFrame(rows, AUDIT_SCHEMA)
    runs = {r["fec_inicio"]: (r["steps"], r["outcome"]) for r in run_status_summary(audit).collect()}
    assert runs == {r1: (2, "complete"), r2: (1, "stopped"), r3: (2, "failed")}
    pending = {r["fec_inicio"]: (r["staged_rows"], r["history_failed"]) for r in pending_promotions(audit).collect()}
    assert pending == {r2: (11, False), r3: (12, True)}
