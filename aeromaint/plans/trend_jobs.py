"""Jobs on how readings, use and events develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeromaint.operators import level_shifts as LS
from aeromaint.operators import maintenance as M
from aeromaint.operators import survival as SV
from aeromaint.operators import trends as TR
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.sources import tables as T


def flight_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return TR.flight_anomalies(MJ.flight_summary(spark, folder))


def history_features(spark: SparkSession, folder: str) -> DataFrame:
    return TR.history_features(
        MJ.daily_kpis(spark, folder), MJ.daily_sensor_avg(spark, folder), MJ.unscheduled_events(spark, folder)
    )


def monthly_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return TR.monthly_reliability(T.utilization(spark, folder), MJ.unscheduled_events(spark, folder))


def event_leadup(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix is stored first, as it is read twice."""
    return TR.event_leadup(MJ.build_matrix(spark, folder), MJ.unscheduled_events(spark, folder))


def sensor_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return LS.level_shifts(MJ.daily_sensor_avg(spark, folder))


def event_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    return SV.event_free_survival(MJ.days_to_next_event(spark, folder), M.log_end(T.maintenance_log(spark, folder)))
