"""Streaming queries: run them, keep their answers, read the latest state.

Every query writes through ``foreachBatch`` into a change table with one
partition per micro-batch id, overwritten when a batch is replayed, so a
restart from the checkpoint never counts a batch twice.  The current result
is the latest change of each key.  Changes that later micro-batches look up are
also filed by day, so that each reads only the days it touches.  Checkpoints and
change tables live under folders the caller names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.functions import parsing as P
from aeromaint.operators import labels as L
from aeromaint.operators import maintenance as M
from aeromaint.operators import matrix as MX
from aeromaint.operators import sensors as SN
from aeromaint.operators import utilization as U
from aeromaint.sources import workspace as W
from aeromaint.streaming import flights as FL

BATCH = "batch_id"
FILED = "filed_day"


def change_writer(folder: str, day: str | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own partition,
    filed by the date column ``day`` if one is named."""
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{folder}/{BATCH}={batch_id:09d}"
        if day is None:
            batch.write.mode("overwrite").parquet(path)
        else:
            filed = batch.withColumn(FILED, F.col(day)).hint("rebalance", FILED)
            filed.write.mode("overwrite").partitionBy(FILED).parquet(path)
    return write


def filed_under(days: DataFrame) -> Column:
    """Whether a change is filed under one of ``days`` (one date column) or under none.

    The days of one micro-batch are few enough to name in a filter, which
    then picks the folders to read.
    """
    wanted = [r[0] for r in days.distinct().collect() if r[0] is not None]
    return F.col(FILED).isin(wanted) | F.col(FILED).isNull()


def latest(spark: SparkSession, folder: str, keys: list[str], schema: str,
           where: Column | None = None) -> DataFrame:
    """The last change of each key in a change table (empty if none yet)."""
    if not W.folder_exists(spark, folder):
        return spark.createDataFrame([], schema)
    filed = f", {FILED} date" if where is not None else ""
    changes = spark.read.schema(f"{schema}{filed}, {BATCH} int").parquet(folder)
    if where is not None:
        changes = changes.where(where)
    cols = [c for c in changes.columns if c not in (BATCH, FILED)]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("r"))
    return last.select("r.*")


def run_to_end(stream_df: DataFrame, checkpoint: str,
               handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, in micro-batches, then stop.

    Micro-batches may be larger than the memory, so none is held there.
    """
    def filled(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            handle(batch, batch_id)

    q = (stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(filled)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


FLIGHT_SCHEMA = (
    "file_name string, aircraft_id string, name_day date, first_day date, n_values bigint, "
    "flight_avg double"
)
DAY_SCHEMA = "file_name string, aircraft_id string, day date, flight_avg double, counts boolean"
MATRIX_SCHEMA = (
    "aircraft_id string, day date, FH double, FC bigint, DM bigint, SensorAVG double, "
    "label string, present boolean"
)


def _flight_handler(folder: str) -> Callable[[DataFrame, int], None]:
    write = change_writer(f"{folder}/flights", "name_day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = FL.keep_lines(batch, f"{folder}/lines", batch_id)
        write(FL.touched_flights(kept, f"{folder}/lines"), batch_id)

    return handle


def current_flights(spark: SparkSession, folder: str) -> DataFrame:
    return latest(spark, f"{folder}/flights", ["file_name"], FLIGHT_SCHEMA)


def flight_summary_stream(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Flight rows kept current while ``lines`` (a stream) is consumed."""
    run_to_end(lines, f"{folder}/checkpoint", _flight_handler(folder))
    return current_flights(spark, folder)


def daily_sensor_avg_stream(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Daily sensor averages over the flights kept current from ``lines`` (a stream)."""
    return SN.daily_sensor_avg(flight_summary_stream(spark, lines, folder))


def day_changes(spark: SparkSession, names: DataFrame, folder: str) -> DataFrame:
    """The named files' flights under every day they count for or once did.

    ``counts`` is false under a day that a flight has left, as when its first
    line arrived after others.
    """
    same_name_days = filed_under(names.select(P.day_from_filename("file_name")))
    versions = (
        spark.read.schema(f"{FLIGHT_SCHEMA}, {FILED} date, {BATCH} int").parquet(f"{folder}/flights")
        .where(same_name_days).join(names, "file_name", "left_semi")
    )
    now = F.max_by(F.struct("first_day", "flight_avg"), BATCH).over(Window.partitionBy("file_name"))
    return SN.dated_flights(versions.withColumn("now", now)).select(
        "file_name", *S.KEYS, F.col("now.flight_avg").alias("flight_avg"),
        (F.col("now.first_day").eqNullSafe(F.col(S.DAY)) & F.col("now.flight_avg").isNotNull()).alias("counts"),
    ).distinct()


def matrix_updates(spark: SparkSession, touched: DataFrame, util: DataFrame, log: DataFrame,
                   folder: str) -> DataFrame:
    """Matrix rows of the aircraft-days in ``touched``, from the flights filed under them.

    ``present`` is false for a day that no longer has a row, as when its only
    flight turned out to belong to another day.
    """
    keys = touched.select(*S.KEYS).distinct()
    filed = latest(spark, f"{folder}/flight-days", ["file_name", *S.KEYS], DAY_SCHEMA,
                   filed_under(keys.select(S.DAY)))
    flights = filed.where("counts").join(keys, S.KEYS, "left_semi")
    kpis = U.daily_kpis(U.lookup_utilization(util, keys))
    features = MX.join_kpis_sensors(kpis, SN.daily_sensor_avg(flights, S.DAY))
    rows = L.label_keys(features, M.unscheduled_events(log)).select(*MX.MATRIX_COLUMNS)
    return keys.join(rows, S.KEYS, "left").withColumn("present", F.col(S.LABEL).isNotNull())


def build_matrix_stream(spark: SparkSession, lines: DataFrame, util: DataFrame, log: DataFrame,
                        folder: str) -> DataFrame:
    """The labelled matrix kept current while ``lines`` (a stream) is consumed;
    utilization and the maintenance log are read as tables."""
    keep_flights, write = _flight_handler(folder), change_writer(f"{folder}/matrix")
    days_folder = f"{folder}/flight-days"
    file_by_day = change_writer(days_folder, S.DAY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep_flights(batch, batch_id)
        names = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{folder}/flights/{BATCH}={batch_id:09d}").select("file_name")
        file_by_day(day_changes(spark, names, folder), batch_id)
        touched = spark.read.schema(DAY_SCHEMA).parquet(f"{days_folder}/{BATCH}={batch_id:09d}")
        write(matrix_updates(spark, touched, util, log, folder), batch_id)

    run_to_end(lines, f"{folder}/checkpoint", handle)
    current = latest(spark, f"{folder}/matrix", S.KEYS, MATRIX_SCHEMA)
    return current.where("present").select(*MX.MATRIX_COLUMNS)


def classify_requests_stream(spark: SparkSession, requests: DataFrame, lines: DataFrame,
                             util: DataFrame, model: PipelineModel, folder: str) -> DataFrame:
    """Answers to every request of the ``requests`` stream, one per request.

    The caller loads the model once, and the sensor lines are summarised into
    flights once; each micro-batch is answered with the same rules as the
    batch job and written under its batch id.
    """
    from aeromaint.plans.scoring_jobs import classify_flights

    out = f"{folder}/changes"
    write = change_writer(out)
    flights_path = f"{folder}/flights-by-name"
    SN.flight_summary(lines).write.mode("overwrite").parquet(flights_path)
    flights = spark.read.parquet(flights_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(classify_flights(batch, flights, util, model), batch_id)

    run_to_end(requests, f"{folder}/checkpoint", handle)
    schema = (
        "requestid bigint, aircraft string, date string, day date, status string, FH double, "
        "FC int, DM int, SensorAVG double, verdict string"
    )
    return latest(spark, out, ["requestid"], schema)
