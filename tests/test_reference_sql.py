"""Every job with a reference statement equals DuckDB over the same tables."""

import pytest

from aeromaint.plans import matrix_jobs as MJ
from aeromaint.plans import model_jobs as MO
from aeromaint.plans import reference_sql as R
from aeromaint.plans import scoring_jobs as SJ
from aeromaint.plans import source_jobs as SO
from aeromaint.plans import trend_jobs as TJ
from tests.compare import assert_same, duck

CASES = {
    "dedupe_sensor_lines": (MJ.dedupe_sensor_lines, R.DEDUPED_SENSOR_LINES),
    "sensor_readings": (MJ.sensor_readings, R.SENSOR_READINGS),
    "flight_summary": (MJ.flight_summary, R.FLIGHT_SUMMARY),
    "daily_sensor_avg": (MJ.daily_sensor_avg, R.DAILY_SENSOR_AVG),
    "pooled_vs_flight_mean": (MJ.pooled_vs_flight_mean, R.POOLED_VS_FLIGHT_MEAN),
    "quarantine_sensor_lines": (MJ.quarantine_sensor_lines, R.QUARANTINED_LINES),
    "sensor_file_catalog": (MJ.sensor_file_catalog, R.SENSOR_FILE_CATALOG),
    "flight_day_mismatches": (MJ.flight_day_mismatches, R.FLIGHT_DAY_MISMATCHES),
    "sensor_landing_lag": (MJ.sensor_landing_lag, R.SENSOR_LANDING_LAG),
    "sensor_drift_by_month": (MJ.sensor_drift_by_month, R.SENSOR_DRIFT_BY_MONTH),
    "approx_flights_per_aircraft": (MJ.approx_flights_per_aircraft, R.FLIGHTS_PER_AIRCRAFT),
    "coerce_utilization": (MJ.coerce_utilization, R.COERCED_UTILIZATION),
    "daily_kpis": (MJ.daily_kpis, R.DAILY_KPIS),
    "utilization_key_repeats": (MJ.utilization_key_repeats, R.UTILIZATION_KEY_REPEATS),
    "unscheduled_events": (MJ.unscheduled_events, R.UNSCHEDULED_EVENTS),
    "dedupe_maintenance_events": (MJ.dedupe_maintenance_events, R.DEDUPED_MAINTENANCE_EVENTS),
    "events_by_subsystem_kind": (MJ.events_by_subsystem_kind, R.EVENTS_BY_SUBSYSTEM_KIND),
    "registration_mismatches": (MJ.registration_mismatches, R.REGISTRATION_MISMATCHES),
    "load_source_tables": (SO.load_source_tables, R.SOURCE_COUNTS),
    "join_kpis_sensors": (MJ.join_kpis_sensors, R.KPI_SENSOR_JOIN),
    "build_matrix": (MJ.build_matrix, R.LABELLED_MATRIX),
    "matrix_from_key_tables": (MJ.matrix_from_key_tables, R.LABELLED_MATRIX),
    "coverage_gaps": (MJ.coverage_gaps, R.COVERAGE_GAPS),
    "label_horizon": (MJ.label_horizon, R.HORIZON_LABELS),
    "maintenance_fanout": (MJ.maintenance_fanout, R.MAINTENANCE_PAIRS),
    "days_to_next_event": (MJ.days_to_next_event, R.NEXT_EVENT_DAYS),
    "horizon_sensitivity": (MJ.horizon_sensitivity, R.POSITIVES_BY_HORIZON),
    "incomplete_horizon_days": (MJ.incomplete_horizon_days, R.INCOMPLETE_HORIZON_ROWS),
    "class_counts": (MJ.class_counts, R.LABEL_COUNTS),
    "label_balance_by_aircraft": (MJ.label_balance_by_aircraft, R.LABEL_BALANCE_BY_AIRCRAFT),
    "label_balance_by_month": (MJ.label_balance_by_month, R.LABEL_BALANCE_BY_MONTH),
    "feature_stats_by_label": (MJ.feature_stats_by_label, R.FEATURE_STATS_BY_LABEL),
    "aircraft_activity": (MJ.aircraft_activity, R.AIRCRAFT_ACTIVITY),
    "label_index": (MO.label_index, R.LABEL_INDEX),
    "majority_baseline_metrics": (MO.majority_baseline_metrics, R.MAJORITY_BASELINE),
    "export_matrix_csv": (MO.export_matrix_csv, R.EXPORTED_MATRIX),
    "load_matrix_typed": (MO.load_matrix_typed, R.TYPED_EXPORT),
    "parse_request_dates": (SJ.parse_request_dates, R.REQUEST_DATES),
    "request_status": (SJ.request_status, R.REQUEST_STATUS),
    "request_features": (SJ.request_features, R.REQUEST_FEATURES),
    "request_outcome_counts": (SJ.request_outcome_counts, R.REQUEST_OUTCOME_COUNTS),
    "lookup_request_utilization": (SJ.lookup_request_utilization, R.REQUESTED_UTILIZATION_ROWS),
    "sensor_readings_for_requests": (SJ.sensor_readings_for_requests, R.REQUESTED_FLIGHTS),
    "request_data_freshness": (SJ.request_data_freshness, R.REQUEST_DATA_FRESHNESS),
    "flight_anomalies": (TJ.flight_anomalies, R.FLIGHT_ANOMALIES),
    "history_features": (TJ.history_features, R.HISTORY_FEATURES),
    "monthly_reliability": (TJ.monthly_reliability, R.MONTHLY_RELIABILITY),
    "event_leadup": (TJ.event_leadup, R.EVENT_LEADUP),
    "event_free_survival": (TJ.event_free_survival, R.EVENT_FREE_SURVIVAL),
    "cancel_reversed_loads": (MJ.cancel_reversed_loads, R.REVERSAL_COUNTS),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
