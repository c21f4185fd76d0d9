"""The seven-day maintenance label and the views around it.

An aircraft-day is positive when a qualifying event of the same aircraft
starts on that day or on one of the next ``h`` days.  Rather than pairing
every day of an aircraft with every one of its events (a fan-out that grows
with days x events per aircraft), each event is expanded to the ``h + 1``
days it makes positive.  That is linear in the events, and the result is
keyed exactly like the feature matrix, so the label join reuses the
matrix's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromaint import schema as S


def label_name(is_positive) -> F.Column:
    return F.when(is_positive, F.lit(S.MAINTENANCE)).otherwise(F.lit(S.NON_MAINTENANCE))


def positive_days(events: DataFrame, horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    """Aircraft-days made positive by at least one event, with how many events.

    ``events`` has aircraft_id, event_day and maintenanceid.  Repeated rows of
    one event count once.
    """
    if horizon_days < 0:
        raise ValueError("horizon_days must be at least 0")
    window_days = F.sequence(F.date_sub("event_day", horizon_days), F.col("event_day"))
    return (
        events.select(S.AIRCRAFT, "maintenanceid", F.explode(window_days).alias(S.DAY))
        .groupBy(S.AIRCRAFT, S.DAY)
        .agg(F.countDistinct("maintenanceid").alias("n_events"))
    )


def positive_keys(events: DataFrame, horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    """Distinct aircraft-days made positive by some event: existence only, one
    partial-then-final distinct keyed like the matrix."""
    if horizon_days < 0:
        raise ValueError("horizon_days must be at least 0")
    window_days = F.sequence(F.date_sub("event_day", horizon_days), F.col("event_day"))
    return events.select(S.AIRCRAFT, F.explode(window_days).alias(S.DAY)).distinct()


def label_keys(keys: DataFrame, events: DataFrame, horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    """Adds the label to every (aircraft_id, day) of ``keys``."""
    return label_by_keys(keys, positive_keys(events, horizon_days))


def label_by_keys(keys: DataFrame, positive: DataFrame) -> DataFrame:
    """``label_keys`` with the distinct positive aircraft-days given."""
    return (
        keys.join(positive.withColumn("_positive", F.lit(True)), S.KEYS, "left")
        .withColumn(S.LABEL, label_name(F.col("_positive").isNotNull()))
        .drop("_positive")
    )


def label_horizon(keys: DataFrame, events: DataFrame, horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    """Label every (aircraft_id, day) of ``keys``; adds label and n_events."""
    pos = positive_days(events, horizon_days)
    return (
        keys.join(pos, S.KEYS, "left")
        .withColumn("n_events", F.coalesce(F.col("n_events"), F.lit(0)).cast("long"))
        .withColumn(S.LABEL, label_name(F.col("n_events") > 0))
    )


def event_days(events: DataFrame) -> DataFrame:
    """Distinct (aircraft_id, event_day) pairs: at most one per calendar day."""
    return events.select(S.AIRCRAFT, "event_day").distinct()


def days_to_next_event(keys: DataFrame, events: DataFrame) -> DataFrame:
    """For each key, the first qualifying event day on or after it.

    Keys and distinct event days are merged and scanned per aircraft from the
    last day back, with a frame that only ever grows, so a scan is linear.  Both sides hold at most one row per aircraft and
    calendar day, so the largest window partition is bounded by the length
    of the calendar, however many flights or events a busy aircraft has.
    """
    day_no = F.datediff(F.col(S.DAY), F.lit("1970-01-01").cast("date"))
    k = keys.select(S.AIRCRAFT, S.DAY, F.lit(None).cast("date").alias("event_day"))
    e = event_days(events).select(S.AIRCRAFT, F.col("event_day").alias(S.DAY), "event_day")
    ahead = (
        Window.partitionBy(S.AIRCRAFT)
        .orderBy(day_no.desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = k.withColumn("is_key", F.lit(True)).unionByName(e.withColumn("is_key", F.lit(False)))
    nxt = merged.withColumn("next_event_day", F.min("event_day").over(ahead))
    return nxt.where("is_key").select(
        S.AIRCRAFT,
        S.DAY,
        "next_event_day",
        F.datediff("next_event_day", S.DAY).alias("days_to_next"),
    )


def horizon_sensitivity(next_events: DataFrame, max_horizon: int = 14) -> DataFrame:
    """Positive aircraft-days for every horizon 0..max_horizon, in one pass.

    A day is positive at horizon h exactly when its next event is 0 to h days
    ahead, so one aggregation over ``days_to_next_event`` yields all horizons.
    """
    d = F.col("days_to_next")
    counts = [F.count(F.when((d >= 0) & (d <= h), True)).alias(f"m{h}") for h in range(max_horizon + 1)]
    one_row = next_events.agg(F.count("*").alias("n_days"), *counts)
    stack = ", ".join(f"{h}, m{h}" for h in range(max_horizon + 1))
    return one_row.selectExpr(
        "n_days", f"stack({max_horizon + 1}, {stack}) as (horizon_days, n_maintenance)"
    ).select(
        F.col("horizon_days").cast("int"),
        "n_days",
        F.col("n_maintenance").cast("long"),
        F.when(F.col("n_days") > 0, F.col("n_maintenance") / F.col("n_days")).alias("share"),
    )


def maintenance_fanout(keys: DataFrame, events: DataFrame, horizon_days: int = S.HORIZON_DAYS,
                       salt_buckets: int = 16) -> DataFrame:
    """Every (key, event) pair of the same aircraft, flagged if within the horizon.

    The output is by definition all day x event pairs per aircraft, which is
    how the label was first specified; ``label_horizon`` computes the same
    label linearly.  The key side is salted on the day and the event side
    replicated per salt, so a busy aircraft spreads over ``salt_buckets``
    tasks instead of one.
    """
    salt = F.pmod(F.xxhash64(S.DAY), F.lit(salt_buckets))
    left = keys.select(S.AIRCRAFT, S.DAY).withColumn("salt", salt)
    right = events.select(
        S.AIRCRAFT, "maintenanceid", "event_day",
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("salt"),
    )
    ahead = F.datediff("event_day", S.DAY)
    return left.join(right, [S.AIRCRAFT, "salt"], "left").select(
        S.AIRCRAFT,
        S.DAY,
        "maintenanceid",
        "event_day",
        ahead.alias("days_ahead"),
        F.when(ahead.between(0, horizon_days), 1).otherwise(0).alias("flag"),
    )


def any_event_in_horizon(fanout: DataFrame) -> DataFrame:
    """Collapse ``maintenance_fanout`` to one labelled row per aircraft-day: the
    largest flag decides, as ``label_horizon`` computes directly."""
    return fanout.groupBy(S.AIRCRAFT, S.DAY).agg(F.max("flag").alias("flag")).select(
        S.AIRCRAFT, S.DAY, label_name(F.col("flag") == 1).alias(S.LABEL)
    )


def incomplete_horizon(matrix: DataFrame, log_end, horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    """Matrix rows whose horizon reaches past ``log_end``, the last day of the log."""
    end = F.lit(log_end).cast("date")
    return matrix.where(F.date_add(S.DAY, horizon_days) > end).select(
        S.AIRCRAFT, S.DAY, end.alias("log_end"), S.LABEL
    )
