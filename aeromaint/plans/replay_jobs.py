"""Answers to requests as they could be given at the time, beside those of today."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import model as MD
from aeromaint.operators import scoring as SC
from aeromaint.operators import sensors as SN
from aeromaint.plans import backtest_jobs as BJ
from aeromaint.sources import tables as T
from aeromaint.sources import workspace as W

FLIGHTS = "array<struct<landed_at:timestamp_ntz,flight_avg:double>>"


def sensor_then_and_now(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Requests with their day, ``n_late`` files and the sensor mean without (``sensor_then``) and with them (``sensor_now``).

    An aircraft flies a few flights a day, so they travel to its requests as one
    short list, and no request is paired with flights row by row.
    """
    keys = SC.requested_keys(requests)
    profile = SN.flight_profile(SC.lines_for_keys(lines, keys))
    flown = (
        SN.dated_flights(profile, day_from="name_day").groupBy(F.col(S.AIRCRAFT).alias("aircraft"), S.DAY)
        .agg(F.array_sort(F.collect_list(F.struct("landed_at", "flight_avg"))).alias("flights"))
    )

    def mean(flights: Column) -> Column:
        total = F.aggregate(flights, F.lit(0.0), lambda sum_, flight: sum_ + flight["flight_avg"])
        return F.when(F.size(flights) > 0, total / F.size(flights))

    every = F.coalesce("flights", F.array().cast(FLIGHTS))
    late = F.filter("flights", lambda flight: flight["landed_at"] > F.col("requested_at"))
    on_time = F.filter("flights", lambda flight: flight["landed_at"] <= F.col("requested_at"))
    return (
        SC.with_request_day(requests).join(flown, SC.REQUEST_KEY, "left").withColumn("flights", every)
        .select("requestid", "aircraft", S.DAY, F.size(late).cast("long").alias("n_late"),
                mean(on_time).alias("sensor_then"), mean(F.col("flights")).alias("sensor_now"))
    )


def _verdict(model, rows: DataFrame, when: str) -> DataFrame:
    """``rows`` with ``verdict_<when>`` where the status of that time is ok."""
    usable = F.col(f"status_{when}") == S.STATUS_OK
    kept = F.struct(*rows.columns)
    features = [F.coalesce(F.col(f"sensor_{when}") if c == "SensorAVG" else F.col(c), F.lit(0)).alias(c) for c in S.FEATURES]
    scored = MD.predict(model, rows.select(kept.alias("row"), usable.alias("usable"), *features))
    return scored.select("row.*", F.when(F.col("usable"), F.col(MD.VERDICT)).alias(f"verdict_{when}"))


def replay(requests: DataFrame, lines: DataFrame, util: DataFrame, models: dict, out_folder: str) -> DataFrame:
    """One row per request: its answer with the files that had landed, that of today, and whether they differ.

    Each is the answer of the model of the request's month, which knows only the
    settled past.  Features are stored under ``out_folder`` before the models see them.
    """
    keys = SC.requested_keys(requests)
    kpis = SC.requested_kpis(util, keys).select(F.col(S.AIRCRAFT).alias("aircraft"), S.DAY, "FH", "FC", "DM")
    found = sensor_then_and_now(requests, lines).join(kpis, SC.REQUEST_KEY, "left")
    for when in ("then", "now"):
        sensor = F.col(f"sensor_{when}")
        found = found.withColumn("SensorAVG", sensor).withColumn(f"status_{when}", SC.status_column()).withColumn(
            f"sensor_{when}", F.when(F.col(f"status_{when}") == S.STATUS_OK, sensor)).drop("SensorAVG")
    found.write.parquet(out_folder)
    stored = found.sparkSession.read.parquet(out_folder)

    month = F.trunc(S.DAY, "month")
    with_model = [m for m, model in models.items() if model]
    none = F.lit(None).cast("string")
    parts = [stored.where(~F.coalesce(month.isin(with_model), F.lit(False))).withColumns(
        {"verdict_then": none, "verdict_now": none})]
    for first_day in with_model:
        rows = stored.where(month == F.lit(first_day))
        parts.append(_verdict(models[first_day], _verdict(models[first_day], rows, "then"), "now"))
    answers = reduce(DataFrame.unionByName, parts)
    same = F.col("status_then").eqNullSafe(F.col("status_now")) & F.col("verdict_then").eqNullSafe(F.col("verdict_now"))
    return answers.select(
        "requestid", "aircraft", S.DAY, "n_late", "status_then", "status_now", "sensor_then", "sensor_now",
        "verdict_then", "verdict_now", (~same).alias("changed"))


def replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    return replay(T.scoring_requests(spark, folder), T.sensor_lines(spark, folder), T.utilization(spark, folder),
                  BJ.backtest_run(spark, folder).models, W.new_folder(spark, "replay"))
