"""Jobs over the source folder: sensor files, utilization, log and matrix.

Each job takes a session and the folder that holds the source tables and
returns a lazy DataFrame.  Nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.functions import parsing as P
from aeromaint.operators import labels as L
from aeromaint.operators import maintenance as M
from aeromaint.operators import matrix as MX
from aeromaint.operators import reversals as RV
from aeromaint.operators import sensors as SN
from aeromaint.operators import utilization as U
from aeromaint.sources import matrix_csv as CSV
from aeromaint.sources import tables as T
from aeromaint.sources import workspace as W

# -- sensor files -----------------------------------------------------------

def dedupe_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return SN.dedupe_sensor_lines(T.sensor_lines(spark, folder))


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return SN.sensor_readings(T.sensor_lines(spark, folder))


def flight_summary(spark: SparkSession, folder: str) -> DataFrame:
    return SN.flight_summary(T.sensor_lines(spark, folder))


def daily_sensor_avg(spark: SparkSession, folder: str) -> DataFrame:
    return SN.daily_sensor_avg(flight_summary(spark, folder))


def pooled_vs_flight_mean(spark: SparkSession, folder: str) -> DataFrame:
    return SN.pooled_vs_flight_mean(SN.flight_profile(T.sensor_lines(spark, folder)))


def quarantine_sensor_lines(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the lines that cannot give a reading, with their reason, to their
    own table, a new one unless the caller names a folder, and return that table.  The usable
    lines keep flowing through ``SN.usable_sensor_lines``."""
    out = (out_folder or W.new_folder(spark, "quarantine")).rstrip("/")
    SN.quarantine_sensor_lines(T.sensor_lines(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sensor_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return SN.sensor_file_catalog(T.sensor_lines(spark, folder))


def flight_day_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return SN.flight_day_mismatches(SN.flight_profile(T.sensor_lines(spark, folder)))


def sensor_landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    return SN.sensor_landing_lag(SN.flight_profile(T.sensor_lines(spark, folder)))


def approx_flights_per_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return SN.flights_per_aircraft(T.sensor_lines(spark, folder))


def approx_daily_sensor_median(spark: SparkSession, folder: str) -> DataFrame:
    return SN.daily_sensor_median(T.sensor_lines(spark, folder))


def approx_sensor_quantiles_by_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return SN.sensor_quantiles_by_aircraft(sensor_readings(spark, folder))


def sensor_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return SN.sensor_drift_by_month(flight_summary(spark, folder))


# -- utilization --------------------------------------------------------------

def coerce_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return U.coerce_utilization(T.utilization(spark, folder))


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return U.daily_kpis(T.utilization(spark, folder))


def utilization_key_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return U.utilization_key_repeats(T.utilization(spark, folder))


def cancel_reversed_loads(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the utilization rows that stand (``standing``) and the reversals that match
    no load (``unmatched``) under ``out_folder``, a new one by default; returns the counts per load."""
    out = (out_folder or W.new_folder(spark, "reversals")).rstrip("/")
    util = T.utilization(spark, folder)
    RV.reversal_counts(util).write.mode("overwrite").parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    counts.where("n_unmatched > 0").write.mode("overwrite").parquet(f"{out}/unmatched")
    RV.without_cancelled(util).write.mode("overwrite").parquet(f"{out}/standing")
    return counts


# -- maintenance log ----------------------------------------------------------

def unscheduled_events(spark: SparkSession, folder: str) -> DataFrame:
    return M.unscheduled_events(T.maintenance_log(spark, folder))


def dedupe_maintenance_events(spark: SparkSession, folder: str) -> DataFrame:
    return M.dedupe_maintenance_events(T.maintenance_log(spark, folder))


def events_by_subsystem_kind(spark: SparkSession, folder: str) -> DataFrame:
    return M.events_by_subsystem_kind(T.maintenance_log(spark, folder))


def registration_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    lines = T.sensor_lines(spark, folder)
    from_files = lines.select(P.aircraft_from_filename("file_name").alias(S.AIRCRAFT))
    from_util = T.utilization(spark, folder).select(F.col("aircraftid").alias(S.AIRCRAFT))
    return M.registration_mismatches(T.maintenance_log(spark, folder), from_files.unionByName(from_util))


# -- matrix -------------------------------------------------------------------

def join_kpis_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return MX.features(T.sensor_lines(spark, folder), T.utilization(spark, folder))


def matrix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled matrix as a lazy plan over the source tables."""
    return MX.build_matrix(
        T.sensor_lines(spark, folder), T.utilization(spark, folder), T.maintenance_log(spark, folder)
    )


def build_matrix(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Build the matrix, store it, export it and report its label counts.

    The matrix is written once as a Parquet table under ``out_folder`` (by
    default a new folder under the shared checkpoint folder), with the
    five-column CSV export and the label counts (``counts``) beside it.  In a
    folder that the caller names they replace what an earlier run left there.  Returns the stored table, so callers never recompute the
    plan from the sensor lines.
    """
    out = (out_folder or W.new_folder(spark, "matrix")).rstrip("/")
    matrix_plan(spark, folder).write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    CSV.write_matrix_csv(stored, f"{out}/export")
    MX.class_counts(stored).write.mode("overwrite").parquet(f"{out}/counts")
    return stored


def matrix_from_key_tables(spark: SparkSession, folder: str, buckets: int = 200, prefix: str | None = None) -> DataFrame:
    """The labelled matrix from three stored tables that are bucketed alike.

    Daily sums, sensor averages and positive days are stored as the catalog tables
    ``<prefix>_kpis``, ``_sensor`` and ``_positive`` (a new prefix by default), which
    later jobs can join by aircraft and day without a shuffle too.
    """
    out = W.new_folder(spark, "key-tables")
    prefix = prefix or f"aeromaint_{out.rsplit('/', 1)[1]}"
    tables = {
        "kpis": U.complete_kpis(daily_kpis(spark, folder)), "sensor": daily_sensor_avg(spark, folder),
        "positive": L.positive_keys(unscheduled_events(spark, folder)),
    }
    kpis, sensor, positive = (
        T.stored_by_key(rows, f"{prefix}_{name}", f"{out}/{name}", buckets) for name, rows in tables.items())
    return L.label_by_keys(MX.join_kpis_sensors(kpis, sensor), positive).select(*MX.MATRIX_COLUMNS)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return MX.coverage_gaps(daily_kpis(spark, folder), daily_sensor_avg(spark, folder))


def label_horizon(spark: SparkSession, folder: str, horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    keys = join_kpis_sensors(spark, folder).select(*S.KEYS)
    return L.label_horizon(keys, unscheduled_events(spark, folder), horizon_days).select(
        *S.KEYS, S.LABEL, "n_events"
    )


def maintenance_fanout(spark: SparkSession, folder: str) -> DataFrame:
    keys = join_kpis_sensors(spark, folder).select(*S.KEYS)
    return L.maintenance_fanout(keys, unscheduled_events(spark, folder))


def days_to_next_event(spark: SparkSession, folder: str) -> DataFrame:
    keys = join_kpis_sensors(spark, folder).select(*S.KEYS)
    return L.days_to_next_event(keys, unscheduled_events(spark, folder))


def horizon_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return L.horizon_sensitivity(days_to_next_event(spark, folder))


def incomplete_horizon_days(spark: SparkSession, folder: str) -> DataFrame:
    log = T.maintenance_log(spark, folder)
    log_end = log.agg(F.max(F.to_date("starttime")).alias("d")).first()["d"]
    return L.incomplete_horizon(matrix_plan(spark, folder), log_end)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return MX.class_counts(matrix_plan(spark, folder))


def label_balance_by_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return MX.label_balance_by_aircraft(matrix_plan(spark, folder))


def label_balance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return MX.label_balance_by_month(matrix_plan(spark, folder))


def feature_stats_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return MX.feature_stats_by_label(matrix_plan(spark, folder))


def preview_matrix(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return MX.preview_matrix(matrix_plan(spark, folder), n)


def aircraft_activity(spark: SparkSession, folder: str) -> DataFrame:
    return MX.aircraft_activity(
        flight_summary(spark, folder), daily_kpis(spark, folder), matrix_plan(spark, folder)
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return MX.feature_quantiles(matrix_plan(spark, folder))
