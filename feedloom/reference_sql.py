"""Reference SQL (DuckDB dialect) stating what queries return, for tests against Spark.

Each ``.sql`` file sits beside the code of the query it checks, under a name that says
what it computes, and reads the Parquet tables registered as views under their own names.
Queries whose result is open (random ids, clock times, estimates, written tables) have
no entry.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent

# Query name -> SQL file, relative to the package.
SQL_FILES: dict[str, str] = {
    "file_load_history": "jobs/load_time_counts.sql",
    "route_files": "jobs/landing_file_kinds.sql",
    "cutoff_from_name": "jobs/detail_file_cutoffs.sql",
    "number_lines": "jobs/detail_record_ranks.sql",
    "stamp_load_time": "jobs/batch_load_stamps.sql",
    "load_detail": "plans/published_detail_batch.sql",
    "project_columns": "plans/published_data_columns.sql",
    "read_control_totals": "jobs/control_declared_counts.sql",
    "validate_detail_lines": "jobs/broken_detail_lines.sql",
    "reconcile_control_totals": "jobs/control_reconciliation.sql",
    "file_load_summary": "jobs/detail_file_profiles.sql",
    "redelivered_files": "jobs/repeated_deliveries.sql",
    "movement_corrections": "jobs/corrected_records.sql",
    "late_movements": "jobs/late_published_movements.sql",
    "trim_spaces": "jobs/spaces_trimmed.sql",
    "scrub_text": "jobs/scrubbed_text.sql",
    "remove_commas": "jobs/commas_removed.sql",
    "remove_token": "jobs/token_removed.sql",
    "default_missing_id": "jobs/defaulted_ids.sql",
    "default_missing_folio": "jobs/defaulted_folios.sql",
    "default_missing_date": "jobs/defaulted_dates.sql",
    "default_invalid_date": "jobs/checked_dates.sql",
    "implied_decimal": "jobs/implied_decimal_amounts.sql",
    "decode_base62": "jobs/base62_values.sql",
    "digits_or_zero": "jobs/numeric_or_zero.sql",
    "recode_value": "jobs/recoded_types.sql",
    "add_prefix": "jobs/prefixed_names.sql",
    "normalize_name": "jobs/normalized_names.sql",
    "extract_between": "jobs/bracketed_codes.sql",
    "cleanse_payment_fields": "jobs/cleansed_payments.sql",
    "classify_errors": "jobs/classified_errors.sql",
    "latest_table_status": "jobs/last_table_outcomes.sql",
    "run_status_summary": "jobs/run_outcomes.sql",
    "failure_report": "jobs/monthly_failures.sql",
    "pending_promotions": "jobs/unpromoted_runs.sql",
    "overlapping_loads": "jobs/overlapping_runs.sql",
    "last_good_load": "jobs/last_good_steps.sql",
    "load_sessions": "jobs/busy_sessions.sql",
    "latest_rows": "jobs/newest_audit_rows.sql",
    "enumerate_rows": "jobs/step_row_numbers.sql",
    "union_all": "jobs/history_twice.sql",
    "count_table": "jobs/history_row_count.sql",
    "profile_frame": "jobs/landing_lines_profile.sql",
    "rename_positional": "jobs/renamed_landing_lines.sql",
    "history_reload_duplicates": "jobs/reloaded_history_records.sql",
    "history_counts_by_cutoff": "jobs/history_cutoff_counts.sql",
    "busiest_employers": "jobs/busiest_employers.sql",
    "misspelt_payment_ids": "jobs/misspelt_ids.sql",
    "write_delimited": "jobs/history_round_trip.sql",
    "sql_query": "jobs/audit_step_counts.sql",
    "office_crosswalk_coverage": "jobs/office_pair_coverage.sql",
    "repeated_lines": "jobs/repeated_detail_lines.sql",
}

# SQL of queries whose output leaves some columns open: checked on the other columns.
PARTIAL_SQL_FILES: dict[str, str] = {
    "audit_table_load": "jobs/table_load_audit_rows.sql",
    "audit_failure": "jobs/failure_audit_rows.sql",
}


def _read(rel: str) -> str:
    text = (_ROOT / rel).read_text()
    if "{published_detail_batch}" in text:
        text = text.replace("{published_detail_batch}", _read("plans/published_detail_batch.sql"))
    return text


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL returning exactly the query's rows."""
    return {name: _read(rel) for name, rel in SQL_FILES.items()}


def partial_reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for the determined columns of queries with open columns."""
    return {name: _read(rel) for name, rel in PARTIAL_SQL_FILES.items()}
