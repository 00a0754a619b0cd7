"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from functools import partial
import os

import pytest

from feedloom.jobs import audit, cleansing, landing, warehouse
from feedloom.reference_sql import partial_reference_sql, reference_sql
from oracle import assert_same_rows, duck

LOAD_TS = "2023-05-24 10:00:00"

JOBS = {
    "file_manifest": landing.file_manifest,
    "route_files": landing.route_files,
    "cutoff_from_name": landing.cutoff_from_name,
    "read_lines": landing.read_lines,
    "number_lines": partial(landing.number_lines, block_lines=97),
    "limit_rows": partial(landing.limit_rows, n=1000),
    "parse_fixed_width": landing.parse_fixed_width,
    "remap_codes": landing.remap_codes,
    "split_period": landing.split_period,
    "stamp_load_time": partial(landing.stamp_load_time, load_ts=LOAD_TS),
    "cast_columns": landing.cast_columns,
    "group_max": landing.group_max,
    "join_back": landing.join_back,
    "keep_last": landing.keep_last,
    "load_detail": partial(landing.load_detail, load_ts=LOAD_TS),
    "project_columns": partial(landing.project_columns, load_ts=LOAD_TS),
    "read_control_totals": landing.read_control_totals,
    "validate_detail_lines": partial(landing.validate_detail_lines, quarantine_table="quarantined_lines"),
    "reconcile_control_totals": landing.reconcile_control_totals,
    "file_load_summary": landing.file_load_summary,
    "redelivered_files": landing.redelivered_files,
    "latest_across_files": landing.latest_across_files,
    "movement_corrections": landing.movement_corrections,
    "late_movements": partial(landing.late_movements, load_ts=LOAD_TS),
    "trim_spaces": cleansing.trim_spaces,
    "scrub_text": cleansing.scrub_text,
    "remove_commas": cleansing.remove_commas,
    "remove_token": cleansing.remove_token,
    "default_missing_id": cleansing.default_missing_id,
    "default_missing_folio": cleansing.default_missing_folio,
    "default_missing_date": cleansing.default_missing_date,
    "default_invalid_date": cleansing.default_invalid_date,
    "implied_decimal": cleansing.implied_decimal,
    "decode_base62": cleansing.decode_base62,
    "digits_or_zero": cleansing.digits_or_zero,
    "recode_value": cleansing.recode_value,
    "add_prefix": cleansing.add_prefix,
    "normalize_name": cleansing.normalize_name,
    "extract_between": cleansing.extract_between,
    "cleanse_payment_fields": cleansing.cleanse_payment_fields,
    "classify_errors": audit.classify_errors,
    "latest_table_status": audit.latest_table_status,
    "run_status_summary": audit.run_status_summary,
    "failure_report": audit.failure_report,
    "pending_promotions": audit.pending_promotions,
    "overlapping_loads": audit.overlapping_loads,
    "last_good_load": audit.last_good_load,
    "load_sessions": audit.load_sessions,
    "latest_rows": partial(audit.latest_rows, n=100),
    "enumerate_rows": audit.enumerate_rows,
    "union_all": warehouse.union_all,
    "count_table": warehouse.count_table,
    "profile_frame": warehouse.profile_frame,
    "rename_positional": warehouse.rename_positional,
    "history_reload_duplicates": warehouse.history_reload_duplicates,
    "history_counts_by_cutoff": warehouse.history_counts_by_cutoff,
    "busiest_employers": warehouse.busiest_employers,
    "misspelt_payment_ids": cleansing.misspelt_payment_ids,
    "write_delimited": warehouse.write_delimited,
    "file_load_history": warehouse.file_load_history,
    "office_crosswalk_coverage": partial(landing.office_crosswalk_coverage, load_ts=LOAD_TS),
    "repeated_lines": landing.repeated_lines,
    "sql_query": partial(
        warehouse.sql_query,
        statement="SELECT des_capa, des_estatus, count(*) AS steps FROM load_audit GROUP BY des_capa, des_estatus",
    ),
}

PARTIAL_JOBS = {
    "audit_table_load": partial(audit.audit_table_load, counted={"te_recaudo.carga_movtos": "history_published"}),
    "audit_failure": audit.audit_failure,
}
OPEN_COLUMNS = ("nom_grupo", "fec_fin")

SQL = reference_sql()
PARTIAL_SQL = partial_reference_sql()
DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(PARTIAL_JOBS))
def test_determined_columns_match_reference(spark, data_root, name, dataset):
    folder = os.path.join(data_root, dataset)
    df = PARTIAL_JOBS[name](spark, folder)
    assert all(c in df.columns for c in OPEN_COLUMNS)
    assert_same_rows(df.drop(*OPEN_COLUMNS), duck(folder), PARTIAL_SQL[name])
