"""Each job against its reference SQL run by DuckDB over the same tables."""

import pytest

from outage_ledger.plans import admin_jobs, incident_jobs, master_data, reports, store_jobs, waiver_jobs
from outage_ledger.plans.reference_sql import BY_QUERY
from tests.compare import assert_same_rows

JOBS = {
    "contracted_cameras": reports.contracted_cameras,
    "camera_recorders": reports.camera_recorders,
    "message_flags": reports.message_flags,
    "camera_outages": reports.camera_outages,
    "penalty_report_build": reports.penalty_report_build,
    "report_fanout_factors": reports.report_fanout_factors,
    "dashboard_kpis": reports.dashboard_kpis,
    "penalty_by_zone": reports.penalty_by_zone,
    "penalty_by_recorder": reports.penalty_by_recorder,
    "penalty_per_camera_once": reports.penalty_per_camera_once,
    "zone_dashboard_grid": reports.zone_dashboard_grid,
    "camera_penalty_ranking": reports.camera_penalty_ranking,
    "tariff_sensitivity": reports.tariff_sensitivity,
    "cameras_without_recorder": reports.cameras_without_recorder,
    "contract_exclusions": reports.contract_exclusions,
    "zone_mismatch_incidents": reports.zone_mismatch_incidents,
    "incident_enrichment": incident_jobs.incident_enrichment,
    "incident_details_page": incident_jobs.incident_details_page,
    "incident_status_matrix": incident_jobs.incident_status_matrix,
    "daily_incident_counts": incident_jobs.daily_incident_counts,
    "incident_counts_by_camera": incident_jobs.incident_counts_by_camera,
    "open_incident_backlog": incident_jobs.open_incident_backlog,
    "late_incident_windows": incident_jobs.late_incident_windows,
    "duplicate_alarms": incident_jobs.duplicate_alarms,
    "flapping_cameras_top": incident_jobs.flapping_cameras_top,
    "recorder_wide_outages": incident_jobs.recorder_wide_outages,
    "outage_episodes": incident_jobs.outage_episodes,
    "zone_details": master_data.zone_details,
    "street_details": master_data.street_details,
    "unit_details": master_data.unit_details,
    "waiver_category_list": master_data.waiver_category_list,
    "filter_options": master_data.filter_options,
    "apply_waivers": waiver_jobs.apply_waivers,
    "waiver_request_rejects": waiver_jobs.waiver_request_rejects,
    "waiver_labels": waiver_jobs.waiver_labels,
    "waiver_effect_summary": waiver_jobs.waiver_effect_summary,
    "waive_and_refresh": waiver_jobs.waive_and_refresh,
    "login_audit_append": admin_jobs.login_audit_append,
    "last_login_update": admin_jobs.last_login_update,
    "user_constraint_check": admin_jobs.user_constraint_check,
    "login_activity_daily": admin_jobs.login_activity_daily,
    "report_print_table": store_jobs.report_print_table,
    "report_page_bounds": reports.report_page_bounds,
    "detailed_report_page": reports.detailed_report_page,
    "penalty_trend_by_month": store_jobs.penalty_trend_by_month,
    "repeat_offender_cameras": store_jobs.repeat_offender_cameras,
    "relative_window_kpis": reports.relative_window_kpis,
    "monthly_penalty_backfill": store_jobs.monthly_penalty_backfill,
    "penalty_report_refresh": store_jobs.penalty_report_refresh,
    "report_row_validation": store_jobs.report_row_validation,
    "report_csv_export": store_jobs.report_csv_export,
    "report_display_table": store_jobs.report_display_table,
    "incidents_by_id_list": incident_jobs.incidents_by_id_list,
    "waiver_report_diff": waiver_jobs.waiver_report_diff,
    "source_table_load": admin_jobs.source_table_load,
    "source_key_audit": admin_jobs.source_key_audit,
    "camera_monthly_availability": incident_jobs.camera_monthly_availability,
    "incident_log_ingest": admin_jobs.incident_log_ingest,
    "camera_availability_sla": incident_jobs.camera_availability_sla,
    "zone_outage_hours": incident_jobs.zone_outage_hours,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(name, spark, sf_dir, duck):
    got = JOBS[name](spark, sf_dir).toPandas()
    want = duck.sql(BY_QUERY[name]).df()
    assert list(got.columns) == [c for c in got.columns]
    assert_same_rows(got, want, list(got.columns))


def test_every_reference_has_a_job():
    assert set(BY_QUERY) == set(JOBS)


@pytest.fixture(scope="module")
def odd():
    import os

    import duckdb

    from outage_ledger.schemas import SOURCE_TABLES

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_odd_rows(name, spark, odd):
    root, con = odd
    got = JOBS[name](spark, root).toPandas()
    want = con.sql(BY_QUERY[name]).df()
    assert_same_rows(got, want, list(got.columns))
