"""Scoring requests: validation, feature assembly and status.

A request names one aircraft and one day as typed by a caller.  Requests
repeat: the same aircraft and day may be asked many times, and a busy
aircraft draws a large share of them.  Features are therefore computed once
per distinct requested key and joined back to the requests, so the expensive
side never sees the repetition, and adaptive execution splits a hot key of
the request side across tasks.

For scoring, a flight is dated by the day in its file name, which lets the
sensor lines be cut down to the requested files before they are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.functions import parsing as P
from aeromaint.operators import sensors as SN
from aeromaint.operators import utilization as U

REQUEST_KEY = ["aircraft", S.DAY]


def with_request_day(requests: DataFrame) -> DataFrame:
    """Adds ``day``: the request date read as d-M-yy, null when unusable."""
    return requests.withColumn(S.DAY, P.parse_request_day("date"))


def parse_request_dates(requests: DataFrame) -> DataFrame:
    """Every distinct date text, the day it denotes and how often it was asked."""
    return (
        requests.groupBy("date")
        .agg(F.count("*").alias("n_requests"))
        .select("date", P.parse_request_day("date").alias(S.DAY), "n_requests")
    )


def requested_keys(requests: DataFrame) -> DataFrame:
    """Distinct (aircraft_id, day) pairs asked for with a usable day."""
    return (
        with_request_day(requests)
        .where(F.col("aircraft").isNotNull() & F.col(S.DAY).isNotNull())
        .select(F.col("aircraft").alias(S.AIRCRAFT), S.DAY)
        .distinct()
    )


def lines_for_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Only the lines of sensor files named for one of the (aircraft_id, day) keys.

    A listing of files will do as well: only ``file_name`` is looked at.  The match is on the name's aircraft and ddmmyy token, before any parsing,
    so lines of other files are dropped right after the scan.
    """
    tokens = keys.select(
        F.col(S.AIRCRAFT).alias("_aircraft"), P.day_token(S.DAY).alias("_token")
    ).distinct()
    named = lines.withColumn("_aircraft", P.aircraft_from_filename("file_name")).withColumn(
        "_token", P.name_day_token("file_name")
    )
    return named.join(tokens, ["_aircraft", "_token"], "left_semi").drop("_aircraft", "_token")


def flights_for_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Flights whose file name carries one of the keys, one row per flight."""
    flights = SN.flight_summary(lines_for_keys(lines, keys))
    wanted = keys.select(S.AIRCRAFT, F.col(S.DAY).alias("name_day"))
    return flights.join(wanted, [S.AIRCRAFT, "name_day"], "left_semi")


def requested_kpis(util: DataFrame, keys: DataFrame) -> DataFrame:
    """Daily KPI sums of the requested keys only: the utilization rows are cut
    to those keys by a semi-join before they are summed."""
    return U.daily_kpis(U.lookup_utilization(util, keys))


def any_of(conditions: list[Column]) -> Column:
    """Whether one of ``conditions`` holds; false of none.

    They are joined in pairs, since Spark goes through a condition by recursion,
    and a chain of several hundred is too deep for its stack.
    """
    while len(conditions) > 1:
        pairs = [a | b for a, b in zip(conditions[::2], conditions[1::2])]
        conditions = pairs + conditions[2 * len(pairs):]
    return conditions[0] if conditions else F.lit(False)


# Keys that are written out in a filter; beyond, only their days are.
MOST_WRITTEN_KEYS = 20_000


def on_requested_keys(util: DataFrame, keys: DataFrame, most_written: int = MOST_WRITTEN_KEYS) -> DataFrame:
    """Utilization rows of the (aircraft_id, day) keys, and no others.

    The keys become a plain filter, aircraft by day, that a database or a Parquet
    scan applies itself.  Of more than ``most_written`` keys only the days, at most
    as many as the calendar has, are written out, and a join sees to the aircraft.
    """
    written = keys.select(*S.KEYS).distinct().limit(most_written + 1).collect()
    if len(written) > most_written:
        days = [row[S.DAY] for row in keys.select(S.DAY).distinct().collect()]
        return U.rows_of_keys(util.where(F.col("timeid").isin(days)), keys)
    by_day: dict = {}
    for row in written:
        by_day.setdefault(row[S.DAY], []).append(row[S.AIRCRAFT])
    wanted = [(F.col("timeid") == F.lit(day)) & F.col("aircraftid").isin(aircraft) for day, aircraft in by_day.items()]
    return util.where(any_of(wanted))


def key_features(keys: DataFrame, kpis: DataFrame, name_day_flights: DataFrame) -> DataFrame:
    """KPI sums and name-day sensor mean for each (aircraft_id, day) key."""
    sensor = SN.daily_sensor_avg(name_day_flights, day_from="name_day").select(
        S.AIRCRAFT, S.DAY, "SensorAVG"
    )
    return (
        keys.join(kpis.select(S.AIRCRAFT, S.DAY, "FH", "FC", "DM"), S.KEYS, "left")
        .join(sensor, S.KEYS, "left")
    )


def status_column() -> F.Column:
    """The first failing check of a request, or ok."""
    incomplete = F.col("FH").isNull() | F.col("FC").isNull() | F.col("DM").isNull()
    return (
        F.when(F.col(S.DAY).isNull(), F.lit(S.STATUS_BAD_DATE))
        .when(incomplete, F.lit(S.STATUS_NO_UTILIZATION))
        .when(F.col("SensorAVG").isNull(), F.lit(S.STATUS_NO_SENSOR))
        .otherwise(F.lit(S.STATUS_OK))
    )


def request_features(requests: DataFrame, lines: DataFrame, util: DataFrame) -> DataFrame:
    """Every request with its day, four features (null where missing) and status."""
    req = with_request_day(requests)
    keys = requested_keys(requests)
    feats = key_features(keys, requested_kpis(util, keys), flights_for_keys(lines, keys))
    feats = feats.withColumnRenamed(S.AIRCRAFT, "aircraft")
    return req.join(feats, REQUEST_KEY, "left").withColumn("status", status_column())


def request_status(features: DataFrame) -> DataFrame:
    return features.select("requestid", "aircraft", "date", S.DAY, "status")


def outcome_counts(status: DataFrame) -> DataFrame:
    """Requests per status; all four statuses always appear."""
    counts = status.agg(
        *[F.count(F.when(F.col("status") == s, True)).alias(s) for s in S.STATUSES]
    )
    pairs = ", ".join(f"'{s}', `{s}`" for s in S.STATUSES)
    return counts.selectExpr(f"stack({len(S.STATUSES)}, {pairs}) as (status, n)").select(
        "status", F.col("n").cast("long")
    )


def first_refusal(status: DataFrame) -> tuple[int, str] | None:
    """The lowest request id that is not ok, with its status, or None."""
    row = (
        status.where(F.col("status") != S.STATUS_OK)
        .agg(F.min_by(F.struct("requestid", "status"), F.col("requestid")).alias("r"))
        .first()
    )
    if row is None or row["r"] is None:
        return None
    return row["r"]["requestid"], row["r"]["status"]


class RequestRefused(RuntimeError):
    """Raised in strict mode for the first request that cannot be scored."""


def require_all_ok(status: DataFrame) -> None:
    refused = first_refusal(status)
    if refused is not None:
        rid, st = refused
        raise RequestRefused(f"request {rid} cannot be scored: {st}")


def request_data_freshness(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """For every request: how many sensor files its answer would use, when the
    newest of them landed, and the seconds from that landing to the request
    (negative when a file landed after the request was made)."""
    keys = requested_keys(requests)
    profile = SN.flight_profile(lines_for_keys(lines, keys))
    used = (
        SN.dated_flights(profile, day_from="name_day")
        .join(keys, S.KEYS, "left_semi")
        .groupBy(S.AIRCRAFT, S.DAY)
        .agg(F.count("*").alias("n_files"), F.max("landed_at").alias("newest_landing"))
        .withColumnRenamed(S.AIRCRAFT, "aircraft")
    )
    req = with_request_day(requests)
    return req.join(used, REQUEST_KEY, "left").select(
        "requestid",
        "aircraft",
        S.DAY,
        "requested_at",
        F.coalesce(F.col("n_files"), F.lit(0)).cast("long").alias("n_files"),
        "newest_landing",
        F.timestamp_diff("SECOND", F.col("newest_landing"), F.col("requested_at")).alias("margin_seconds"),
    )
