"""The warehouse utilization table: typing, daily sums and key checks.

A key (aircraftid, timeid) may arrive several times: in split loads, as
exact repeats or as reversal rows with negated values.  Every row counts in
the daily sums, as the warehouse meant it to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.functions import parsing as P


def coerce_utilization(util: DataFrame) -> DataFrame:
    """Aircraft, day and the three model measures: hours as double, cycles and
    delay minutes truncated toward zero, row by row.  Nulls stay null."""
    return util.select(
        F.col("aircraftid").alias(S.AIRCRAFT),
        F.col("timeid").alias(S.DAY),
        F.col("flighthours").cast("double").alias("fh"),
        P.truncate_to_long("flightcycles").alias("fc"),
        P.truncate_to_long("delayedminutes").alias("dm"),
    )


def daily_kpis(util: DataFrame) -> DataFrame:
    """Sums of the three measures per aircraft-day; null when a measure has no value."""
    return (
        coerce_utilization(util)
        .groupBy(S.AIRCRAFT, S.DAY)
        .agg(
            F.sum("fh").alias("FH"),
            F.sum("fc").alias("FC"),
            F.sum("dm").alias("DM"),
            F.count("*").alias("n_rows"),
        )
    )


def complete_kpis(kpis: DataFrame) -> DataFrame:
    """Daily KPI rows whose three sums are all known: the ones a model can use."""
    return kpis.where(F.col("FH").isNotNull() & F.col("FC").isNotNull() & F.col("DM").isNotNull())


def utilization_key_repeats(util: DataFrame) -> DataFrame:
    """Keys delivered more than once: rows, distinct rows and reversal rows.

    Distinct rows are counted by grouping on every column first (nulls group
    together), then rolling those groups up to the key.
    """
    cols = util.columns
    per_row = util.groupBy(*cols).agg(F.count("*").alias("copies"))
    return (
        per_row.groupBy("aircraftid", "timeid")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            F.sum(F.when(F.col("flighthours") < 0, F.col("copies")).otherwise(0)).alias("n_negative"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "aircraftid",
            "timeid",
            F.col("n_rows").cast("long"),
            F.col("n_distinct").cast("long"),
            F.col("n_negative").cast("long"),
        )
    )


def lookup_utilization(util: DataFrame, keys: DataFrame) -> DataFrame:
    """Utilization rows of the given (aircraft_id, day) keys, exact repeats kept.

    A semi-join: keys are compared as values, a row matched by many keys
    appears once, and the key table may be as large as the data.
    """
    return rows_of_keys(util, keys).select("aircraftid", "timeid", "flighthours", "flightcycles", "delayedminutes")


def rows_of_keys(util: DataFrame, keys: DataFrame) -> DataFrame:
    wanted = keys.select(F.col(S.AIRCRAFT).alias("aircraftid"), F.col(S.DAY).alias("timeid"))
    return util.join(wanted, ["aircraftid", "timeid"], "left_semi")
