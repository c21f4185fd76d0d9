"""How an aircraft's readings, use and events develop over time.

Windows run over at most one row per aircraft and calendar day, so the work
of a busy aircraft is bounded by the calendar, not by its flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import sensors as SN

LEADUP_DAYS = 30
# A standard deviation below this is rounding noise and counts as none.
MIN_DEVIATION = 1e-6


def _by_day(days_back: int, until: int = 0):
    """The rows of an aircraft from ``days_back`` days before a row's day to ``until`` days after."""
    day_no = F.datediff(F.col(S.DAY), F.lit("1970-01-01").cast("date"))
    return Window.partitionBy(S.AIRCRAFT).orderBy(day_no).rangeBetween(-days_back, until)


def flight_anomalies(flights: DataFrame, days_back: int = 30) -> DataFrame:
    """Each flight's mean reading against the aircraft's flights of the days before.

    Flights are summed up per day first (count, mean, squared deviations); a
    window gathers the at most ``days_back`` earlier days of each day and merges
    their sums around the common mean, which stays exact where a plain sum of
    squares would not.  Flights of the same day are not among the earlier ones.
    """
    dated = SN.dated_flights(flights)
    days = dated.groupBy(S.AIRCRAFT, S.DAY).agg(
        F.count("*").alias("n"),
        F.avg("flight_avg").alias("mean"),
        (F.var_pop("flight_avg") * F.count("*")).alias("squares"),
    )
    earlier = F.collect_list(F.struct("n", "mean", "squares")).over(_by_day(days_back, -1))
    n, mean = F.col("n_before"), F.col("mean_before")
    zero = F.lit(0.0)
    squares = F.aggregate(
        "earlier", zero, lambda acc, d: acc + d["squares"] + d["n"] * (d["mean"] - mean) * (d["mean"] - mean)
    )
    sd = F.when(n > 1, F.sqrt(squares / (n - 1)))
    before = (
        days.select(S.AIRCRAFT, S.DAY, earlier.alias("earlier"))
        .withColumn("n_before", F.aggregate("earlier", F.lit(0).cast("long"), lambda acc, d: acc + d["n"]))
        .withColumn("mean_before", F.when(n > 0, F.aggregate("earlier", zero, lambda acc, d: acc + d["n"] * d["mean"]) / n))
        .withColumn("sd_before", F.when(sd < MIN_DEVIATION, 0.0).otherwise(sd))
        .drop("earlier")
    )
    return dated.join(before, S.KEYS, "left").select(
        "file_name",
        S.AIRCRAFT,
        "first_day",
        "flight_avg",
        F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"),
        "mean_before",
        "sd_before",
        F.when(F.col("sd_before") > 0, (F.col("flight_avg") - mean) / F.col("sd_before")).alias("deviation"),
    )


HISTORY_FEATURES = ["fh_7", "fh_30", "fc_7", "fc_30", "dm_7", "dm_30", "sensor_7", "sensor_30", "days_since_event"]


def history_features(kpis: DataFrame, sensor_avg: DataFrame, events: DataFrame) -> DataFrame:
    """Each matrix day with the aircraft's use, delays and readings of the last
    7 and 30 days, the day included, and the days since its last event before it.

    Days with only utilization or only readings count in the windows too.  Nothing
    dated after a day changes its row.
    """
    days = (
        kpis.select(*S.KEYS, "FH", "FC", "DM")
        .join(sensor_avg.select(*S.KEYS, "SensorAVG"), S.KEYS, "full_outer")
    )
    # An event day without other data gets a row of its own, left out at the end.
    event_days = events.select(S.AIRCRAFT, F.col("event_day").alias(S.DAY), "event_day").distinct()
    merged = days.unionByName(event_days, allowMissingColumns=True)
    before = _by_day(0).rangeBetween(Window.unboundedPreceding, -1)
    sums = [
        F.sum(c).over(_by_day(n - 1)).alias(f"{c.lower()}_{n}") for c in ("FH", "FC", "DM") for n in (7, 30)
    ]
    means = [F.avg("SensorAVG").over(_by_day(n - 1)).alias(f"sensor_{n}") for n in (7, 30)]
    since = F.datediff(S.DAY, F.max("event_day").over(before)).alias("days_since_event")
    complete = F.lit(True)
    for c in S.FEATURES:
        complete = complete & F.col(c).isNotNull()
    return (
        merged.select(*S.KEYS, complete.alias("_in_matrix"), *sums, *means, since)
        .where("_in_matrix")
        .select(*S.KEYS, *HISTORY_FEATURES)
    )


def monthly_reliability(util: DataFrame, events: DataFrame) -> DataFrame:
    """Hours, cycles, delays, cancellations and unscheduled events per aircraft
    and month, with events per 1000 hours and delays per 100 cycles.

    Hours are summed as decimals, so reversals cancel exactly.
    """
    key = [S.AIRCRAFT, "month"]
    use = util.groupBy(F.col("aircraftid").alias(S.AIRCRAFT), F.trunc("timeid", "month").alias("month")).agg(
        F.sum("flighthours").cast("double").alias("fh"),
        F.sum(F.col("flightcycles").cast("long")).alias("fc"),
        F.sum(F.col("delays").cast("long")).alias("delays"),
        F.sum(F.col("cancellations").cast("long")).alias("cancellations"),
    )
    worked = (
        events.dropDuplicates(["maintenanceid"])
        .groupBy(S.AIRCRAFT, F.trunc("event_day", "month").alias("month"))
        .agg(F.count("*").alias("n_events"))
    )
    n = F.coalesce("n_events", F.lit(0)).cast("long")
    return use.join(worked, key, "full_outer").select(
        *key, "fh", "fc", "delays", "cancellations",
        n.alias("n_events"),
        F.when(F.col("fh") > 0, 1000 * n / F.col("fh")).alias("events_per_1000_fh"),
        F.when(F.col("fc") > 0, 100 * F.col("delays") / F.col("fc")).alias("delays_per_100_fc"),
    )


def lead_days(events: DataFrame, days_back: int) -> DataFrame:
    """Every event once per day from ``days_back`` days before it to its own day."""
    window_days = F.sequence(F.date_sub("event_day", days_back), F.col("event_day"))
    return events.dropDuplicates(["maintenanceid"]).select(
        "maintenanceid", S.AIRCRAFT, "event_day", F.explode(window_days).alias(S.DAY)
    )


def event_leadup(matrix: DataFrame, events: DataFrame, days_back: int = LEADUP_DAYS) -> DataFrame:
    """Mean features by days before an event, beside the aircraft's usual reading.

    Pairs of event and day are summed per aircraft before its usual reading is
    joined, so that join sees a few rows per aircraft.
    """
    pairs = lead_days(events, days_back).join(matrix.select(*S.KEYS, *S.FEATURES), S.KEYS)
    per_aircraft = pairs.groupBy(S.AIRCRAFT, F.datediff("event_day", S.DAY).alias("days_before")).agg(
        F.count("*").alias("n"), *[F.sum(F.col(c).cast("double")).alias(c) for c in S.FEATURES]
    )
    usual = matrix.groupBy(S.AIRCRAFT).agg(F.avg("SensorAVG").alias("usual"))
    n = F.sum("n")
    means = per_aircraft.join(usual, S.AIRCRAFT).groupBy("days_before").agg(
        n.alias("n_pairs"),
        (F.sum("SensorAVG") / n).alias("mean_sensor"),
        (F.sum(F.col("usual") * F.col("n")) / n).alias("usual_sensor"),
        (F.sum("FH") / n).alias("mean_fh"),
        (F.sum("FC") / n).alias("mean_fc"),
        (F.sum("DM") / n).alias("mean_dm"),
    )
    every = matrix.sparkSession.range(days_back + 1).select(F.col("id").cast("int").alias("days_before"))
    return every.join(means, "days_before", "left").withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)).cast("long"))
