"""Jobs that validate and answer scoring requests with the saved model."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.functions import parsing as P
from aeromaint.operators import explanations as EX
from aeromaint.operators import model as MD
from aeromaint.operators import scoring as SC
from aeromaint.operators import sensors as SN
from aeromaint.operators import utilization as U
from aeromaint.plans import model_jobs as MJ
from aeromaint.sources import sensor_files as SF
from aeromaint.sources import tables as T
from aeromaint.sources import workspace as W


def classify(requests: DataFrame, lines: DataFrame, util: DataFrame, model: PipelineModel,
             strict: bool = False) -> DataFrame:
    """``classify_flights`` with the flights taken from raw sensor lines: only
    files named for a requested aircraft and day are parsed."""
    flights = SC.flights_for_keys(lines, SC.requested_keys(requests))
    return classify_flights(requests, flights, util, model, strict)


def classify_flights(requests: DataFrame, flights: DataFrame, util: DataFrame, model: PipelineModel,
                     strict: bool = False) -> DataFrame:
    """One answer per request: status, features and, when ok, the verdict.

    ``flights`` are rows of ``flight_summary``; those nobody asked for are left out.

    Features and verdicts are computed once per distinct requested key, only
    complete feature rows reach the model, and the answers are joined back
    to every request.  With ``strict`` the first request that is not ok
    raises, naming its status.
    """
    req = SC.with_request_day(requests)
    keys = SC.requested_keys(requests)
    wanted = flights.join(keys.withColumnRenamed(S.DAY, "name_day"), [S.AIRCRAFT, "name_day"], "left_semi")
    W.checkpoint_root(requests.sparkSession)
    # Read twice below: for the model, and for the answers that need no verdict.
    feats = SC.key_features(keys, SC.requested_kpis(util, keys), wanted).checkpoint()
    complete = feats.where(
        F.col("FH").isNotNull() & F.col("FC").isNotNull() & F.col("DM").isNotNull()
        & F.col("SensorAVG").isNotNull()
    )
    verdicts = MD.predict(model, complete).select(*S.KEYS, MD.VERDICT)
    answered = feats.join(verdicts, S.KEYS, "left").withColumnRenamed(S.AIRCRAFT, "aircraft")
    out = req.join(answered, SC.REQUEST_KEY, "left").withColumn("status", SC.status_column())
    ok = F.col("status") == S.STATUS_OK
    result = out.select(
        "requestid",
        "aircraft",
        "date",
        S.DAY,
        "status",
        F.when(ok, F.col("FH")).alias("FH"),
        F.when(ok, F.col("FC").try_cast("int")).alias("FC"),
        F.when(ok, F.col("DM").try_cast("int")).alias("DM"),
        F.when(ok, F.col("SensorAVG")).alias("SensorAVG"),
        F.when(ok, F.col(MD.VERDICT)).alias(MD.VERDICT),
    )
    if strict:
        SC.require_all_ok(result)
    return result


def classify_from_files(requests: DataFrame, sensor_folder: str, util: DataFrame, model: PipelineModel,
                        glob: str = "*.csv") -> DataFrame:
    """``classify_flights`` from a folder of sensor files: only files named for a
    requested aircraft and day are opened, only utilization of these aircraft-days is fetched."""
    keys = SC.requested_keys(requests)
    listed = SC.lines_for_keys(SF.list_sensor_files(requests.sparkSession, sensor_folder, glob), keys)
    flights = SN.flight_summary(SF.read_listed_files(listed, sensor_folder))
    return classify_flights(requests, flights, SC.on_requested_keys(util, keys), model)


def day_features(lines: DataFrame, util: DataFrame, day: datetime.date) -> DataFrame:
    """The features of every aircraft that can be scored on ``day``.

    Only sensor files whose name starts with the day's ddmmyy token are read;
    the prefix test is pushed into the Parquet scan.
    """
    token = day.strftime("%d%m%y")
    day_lines = lines.where(F.col("file_name").startswith(token))
    flights = SN.flight_summary(day_lines).where(F.col("name_day") == F.lit(day))
    sensor = SN.daily_sensor_avg(flights, day_from="name_day")
    kpis = U.complete_kpis(U.daily_kpis(util.where(F.col("timeid") == F.lit(day))))
    return kpis.select(*S.KEYS, "FH", "FC", "DM").join(
        sensor.select(*S.KEYS, "SensorAVG"), S.KEYS
    )


def classify_day(lines: DataFrame, util: DataFrame, model: PipelineModel,
                 day: datetime.date) -> DataFrame:
    """Every aircraft that can be scored on ``day``, with its verdict."""
    scored = MD.predict(model, day_features(lines, util, day))
    return scored.select(
        S.AIRCRAFT,
        S.DAY,
        "FH",
        F.col("FC").try_cast("int").alias("FC"),
        F.col("DM").try_cast("int").alias("DM"),
        "SensorAVG",
        MD.VERDICT,
    )


def latest_scorable_day(lines: DataFrame, util: DataFrame) -> datetime.date | None:
    """The most recent day on which at least one aircraft can be scored.

    File names and utilization tell the days in question, at most as many as the
    calendar has.  They are tried from the last one back, and only their files are read.
    """
    named = lines.select(P.aircraft_from_filename("file_name").alias(S.AIRCRAFT),
                         P.day_from_filename("file_name").alias(S.DAY)).distinct()
    days = U.complete_kpis(U.daily_kpis(util)).join(named, S.KEYS).select(S.DAY).distinct().collect()
    return next((day for day in sorted((r[S.DAY] for r in days), reverse=True)
                 if not day_features(lines, util, day).isEmpty()), None)


# -- registered jobs --------------------------------------------------------------

def parse_request_dates(spark: SparkSession, folder: str) -> DataFrame:
    return SC.parse_request_dates(T.scoring_requests(spark, folder))


def request_features(spark: SparkSession, folder: str) -> DataFrame:
    feats = SC.request_features(
        T.scoring_requests(spark, folder), T.sensor_lines(spark, folder), T.utilization(spark, folder)
    )
    return feats.select("requestid", "aircraft", S.DAY, "FH", "FC", "DM", "SensorAVG")


def request_status(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    feats = SC.request_features(
        T.scoring_requests(spark, folder), T.sensor_lines(spark, folder), T.utilization(spark, folder)
    )
    status = SC.request_status(feats)
    if strict:
        SC.require_all_ok(status)
    return status


def request_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return SC.outcome_counts(request_status(spark, folder))


def lookup_request_utilization(spark: SparkSession, folder: str) -> DataFrame:
    keys = SC.requested_keys(T.scoring_requests(spark, folder))
    return U.lookup_utilization(T.utilization(spark, folder), keys)


def sensor_readings_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    keys = SC.requested_keys(T.scoring_requests(spark, folder))
    return SC.flights_for_keys(T.sensor_lines(spark, folder), keys)


def request_data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return SC.request_data_freshness(T.scoring_requests(spark, folder), T.sensor_lines(spark, folder))


def classify_requests(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    model = MJ.saved_model(spark, folder)
    return classify(
        T.scoring_requests(spark, folder),
        T.sensor_lines(spark, folder),
        T.utilization(spark, folder),
        model,
        strict=strict,
    )


def explain_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The answers of ``classify_requests`` that have a verdict, with the conditions behind it."""
    run = MJ.training_run(spark, folder)
    tree = EX.leaves(MD.tree_rules(spark, run.model, run.model_path), MD.model_labels(run.model))
    answered = classify_requests(spark, folder).where(F.col("status") == S.STATUS_OK)
    return EX.explain(answered.select("requestid", "aircraft", S.DAY, *S.FEATURES), tree)


def classify_fleet_day(spark: SparkSession, folder: str,
                       day: datetime.date | None = None) -> DataFrame:
    lines, util = T.sensor_lines(spark, folder), T.utilization(spark, folder)
    model = MJ.saved_model(spark, folder)
    if day is None:
        day = latest_scorable_day(lines, util)
    if day is None:
        return classify_day(lines.limit(0), util.limit(0), model, datetime.date(1970, 1, 1))
    return classify_day(lines, util, model, day)
