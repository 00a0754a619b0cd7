"""Audit rows for load steps, built over a table of step outcomes.

A step outcome row says which process ran which step, on which table (``<db>.<table>``,
or null for steps without a table), when, and with which error.  The operators turn
those rows into the 18-field audit record: one row per step, in one projection, with the
error catalogue (a small fixed table) joined by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.cleansing import extract_between

PROCESS_ID = 7
ERROR_TEXT_LIMIT = 149
TABLE_LAYERS = ("lt", "te")
FAILURE_LAYER = "la"

AUDIT_COLUMNS: tuple[str, ...] = (
    "id_proceso", "nom_grupo", "nom_tabla", "nom_fuente", "nom_proceso", "des_proceso", "des_capa",
    "nom_usuario", "fec_inicio", "fec_fin", "fec_proceso_inicio", "fec_proceso_fin", "num_registros",
    "num_error", "des_error", "num_advertencia", "des_advertencia", "des_estatus",
)

AUDIT_SCHEMA = (
    "audit_id bigint, id_proceso int, nom_grupo string, nom_tabla string, nom_fuente string, "
    "nom_proceso string, des_proceso string, des_capa string, nom_usuario string, "
    "fec_inicio timestamp_ntz, fec_fin timestamp_ntz, fec_proceso_inicio timestamp_ntz, "
    "fec_proceso_fin timestamp_ntz, num_registros bigint, num_error int, des_error string, "
    "num_advertencia int, des_advertencia string, des_estatus string"
)


def _has_text(c: Column) -> Column:
    return F.coalesce(c != "", F.lit(False))


def _group_id() -> Column:
    """32 random hex digits, new for each row."""
    return F.replace(F.uuid(), F.lit("-"), F.lit(""))


def _timestamp_ntz(value) -> Column:
    if value is None:
        return F.localtimestamp()
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def classify_errors(steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Split raw error text into a code and a message and attach the code's label.

    The code is the text between '[' and the next '[' or ']'; the message the text between
    '(' and the next '(' or ','; single quotes are removed.  Text without '[' or without
    '(' gets code '0' and the whole text as message.  The label is null for codes outside
    the catalogue.
    """
    text = F.col("error_text")
    structured = (F.instr(text, "[") > 0) & (F.instr(text, "(") > 0)
    classified = steps.where(_has_text(text)).select(
        "step_id",
        F.when(structured, extract_between(text, "[", "]")).otherwise(F.lit("0")).alias("error_id"),
        F.when(structured, extract_between(text, "(", ",")).otherwise(text).alias("message"),
    )
    labels = F.broadcast(catalog.select(F.col("code").alias("error_id"), "label"))
    return classified.join(labels, "error_id", "left").select("step_id", "error_id", "message", "label")


def _error_fields(steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add num_error, des_error and des_estatus from a step's code, text and the catalogue."""
    labels = F.broadcast(catalog.select(F.col("code").alias("_code"), F.col("label").alias("_label")))
    joined = steps.join(labels, steps["error_code"] == labels["_code"], "left")
    failed = _has_text(F.col("error_text"))
    detail = F.concat(F.coalesce(F.col("_label"), F.lit("")), F.lit("-"), F.col("error_text"))
    return (
        joined.withColumn(
            "num_error",
            F.when(F.col("error_code").isNull(), F.lit(0)).otherwise(
                F.substring("error_code", 1, 1).try_cast("int")
            ),
        )
        .withColumn("des_error", F.when(failed, F.substring(detail, 1, ERROR_TEXT_LIMIT)).otherwise(F.lit("")))
        .withColumn("des_estatus", F.when(failed, F.lit("ERROR")).otherwise(F.lit("OK")))
    )


def _audit_select(df: DataFrame, logged_at, **fields: Column) -> DataFrame:
    common = {
        "id_proceso": F.lit(PROCESS_ID),
        "nom_grupo": _group_id(),
        "nom_usuario": F.col("user_name"),
        "fec_inicio": F.col("run_started_at"),
        "fec_fin": _timestamp_ntz(logged_at),
        "fec_proceso_inicio": F.col("step_started_at"),
        "fec_proceso_fin": F.col("step_ended_at"),
        "num_error": F.col("num_error"),
        "des_error": F.col("des_error"),
        "num_advertencia": F.lit(0),
        "des_advertencia": F.lit(""),
        "des_estatus": F.col("des_estatus"),
    }
    common.update(fields)
    return df.select("step_id", *[common[c].alias(c) for c in AUDIT_COLUMNS])


def table_layer(table_name: Column) -> Column:
    """The two-letter layer of a ``<db>.<table>`` name, when the db starts 'lt' or 'te'."""
    db = F.substring_index(table_name, ".", 1)
    prefix = F.substring(db, 1, 2)
    return F.when(F.instr(table_name, ".") > 0, F.when(prefix.isin(*TABLE_LAYERS), prefix))


def _table_counts(table_counts) -> Column:
    if isinstance(table_counts, dict) and table_counts:
        pairs = []
        for name, count in table_counts.items():
            pairs += [F.lit(name), F.lit(count).cast("bigint")]
        return F.try_element_at(F.create_map(*pairs), F.col("table_name"))
    return F.lit(None).cast("bigint")


def audit_table_load(steps: DataFrame, catalog: DataFrame, table_counts=None, logged_at=None) -> DataFrame:
    """The audit row of every step that wrote a staging ('lt') or history ('te') table.

    ``table_counts`` maps a full table name to its whole-table row count, the figure an
    audit row records; names without a count get null.
    """
    layer = table_layer(F.col("table_name"))
    tabled = _error_fields(steps.where(layer.isNotNull()), catalog)
    table = F.substr(F.col("table_name"), F.instr(F.col("table_name"), ".") + 1)
    process = F.concat(F.col("process_name"), F.lit("-"), table)
    return _audit_select(
        tabled,
        logged_at,
        nom_tabla=table,
        nom_fuente=F.col("source_name"),
        nom_proceso=process,
        des_proceso=process,
        des_capa=table_layer(F.col("table_name")),
        num_registros=_table_counts(table_counts),
    )


def audit_failure(steps: DataFrame, catalog: DataFrame, logged_at=None) -> DataFrame:
    """The audit row of every step without a table: layer 'la', count 0."""
    failures = _error_fields(steps.where(F.col("table_name").isNull()), catalog)
    return _audit_select(
        failures,
        logged_at,
        nom_tabla=F.col("process_name"),
        nom_fuente=F.col("source_name"),
        nom_proceso=F.col("process_name"),
        des_proceso=F.col("step_description"),
        des_capa=F.lit(FAILURE_LAYER),
        num_registros=F.lit(0).cast("bigint"),
    )


def audit_steps(steps: DataFrame, catalog: DataFrame, table_counts=None, logged_at=None) -> DataFrame:
    """Audit rows of every auditable step: table loads and steps without a table."""
    return audit_table_load(steps, catalog, table_counts, logged_at).unionByName(
        audit_failure(steps, catalog, logged_at)
    )
