"""The maintenance log: the target events and checks of the log itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.functions import parsing as P


def is_target(subsystem: str = S.TARGET_SUBSYSTEM, kinds: list[str] | None = None):
    """Predicate of a qualifying event; null subsystem or kind never qualifies."""
    kinds = list(S.UNSCHEDULED_KINDS if kinds is None else kinds)
    return F.coalesce((F.col("subsystem") == subsystem) & F.col("kind").isin(kinds), F.lit(False))


def unscheduled_events(
    log: DataFrame, subsystem: str = S.TARGET_SUBSYSTEM, kinds: list[str] | None = None
) -> DataFrame:
    """Events of the target subsystem and unscheduled kinds, with their day.

    The filter is a plain comparison and IN list, so Catalyst pushes it to
    the Parquet or JDBC source.
    """
    kinds = list(S.UNSCHEDULED_KINDS if kinds is None else kinds)
    return log.where((F.col("subsystem") == subsystem) & F.col("kind").isin(kinds)).select(
        "maintenanceid",
        F.col("aircraftregistration").alias(S.AIRCRAFT),
        "starttime",
        F.to_date("starttime").alias("event_day"),
        "kind",
    )


def log_end(log: DataFrame) -> dt.date | None:
    """The last day on which the log has an event of any kind."""
    return log.agg(F.to_date(F.max("starttime"))).first()[0]


def dedupe_maintenance_events(log: DataFrame) -> DataFrame:
    """One row per maintenanceid; rows extracted twice are exact copies."""
    return log.dropDuplicates(["maintenanceid"])


def events_by_subsystem_kind(log: DataFrame) -> DataFrame:
    """Events and distinct aircraft per (subsystem, kind), flagged if they qualify."""
    counts = log.groupBy("subsystem", "kind").agg(
        F.count("*").alias("n_events"),
        F.countDistinct("aircraftregistration").alias("n_aircraft"),
    )
    return counts.withColumn("qualifying", is_target())


def registration_mismatches(log: DataFrame, known_aircraft: DataFrame) -> DataFrame:
    """Registrations matching no known aircraft exactly, with the known aircraft
    they equal once trimmed and upper-cased.

    ``known_aircraft`` holds one column, aircraft_id.
    """
    known = known_aircraft.select(S.AIRCRAFT).where(F.col(S.AIRCRAFT).isNotNull()).distinct()
    regs = log.groupBy("aircraftregistration").agg(
        F.count("*").alias("n_events"),
        F.count(F.when(is_target(), True)).alias("n_qualifying"),
    )
    unknown = regs.join(
        known, regs["aircraftregistration"] == known[S.AIRCRAFT], "left_anti"
    )
    cleaned = F.upper(P.trim_space("aircraftregistration"))
    return (
        unknown.withColumn("cleaned", cleaned)
        .join(known.withColumnRenamed(S.AIRCRAFT, "cleaned_match"),
              F.col("cleaned") == F.col("cleaned_match"), "left")
        .select("aircraftregistration", "n_events", "n_qualifying", "cleaned_match")
    )
