"""Keep a stored matrix table current as input arrives in batches.

A batch has an id of the caller's choice and any sensor files, utilization
rows and maintenance events.  Rows for a day that was merged before simply
come in a new batch.  All tables are plain Parquet under one folder:

* ``flights`` (one row per sensor file; a file lands whole), ``utilization``
  and ``events`` hold what was received, partitioned by batch;
* ``matrix`` holds the result, partitioned by month;
* ``merged`` lists the batches that are in the result.

A merge writes the batch's rows, finds the months that they or the horizon of
their events reach, and rebuilds these months from the received rows.  Every
write replaces just the partitions it covers, and a batch is listed last, so a
merge that stopped half-way is simply done again with the same outcome.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import labels as L
from aeromaint.operators import maintenance as M
from aeromaint.operators import matrix as MX
from aeromaint.operators import sensors as SN
from aeromaint.operators import utilization as U
from aeromaint.sources import tables as T
from aeromaint.sources import workspace as W

BATCH, MONTH = "batch", "month"
SCHEMAS = {
    "flights": "file_name string, aircraft_id string, name_day date, first_day date, n_values bigint, "
               f"flight_avg double, {MONTH} date, {BATCH} string",
    "utilization": f"aircraft_id string, day date, fh double, fc bigint, dm bigint, {MONTH} date, {BATCH} string",
    "events": "maintenanceid bigint, aircraft_id string, starttime timestamp_ntz, event_day date, kind string, "
              f"{BATCH} string",
    "matrix": "aircraft_id string, day date, FH double, FC bigint, DM bigint, SensorAVG double, label string, "
              f"{MONTH} date",
    "merged": f"n_rows bigint, {BATCH} string",
}


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    if not W.folder_exists(spark, f"{root}/{name}"):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}")


def _replace(rows: DataFrame, root: str, name: str) -> None:
    """Write ``rows`` in place of the partitions they fall in."""
    parts = [c for c in (MONTH, BATCH) if c in rows.columns]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{root}/{name}")


def stored_matrix(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "matrix").drop(MONTH)


def merged_batches(spark: SparkSession, root: str) -> dict[str, int]:
    """The number of rows of every merged batch, by its id."""
    return {r[BATCH]: r["n_rows"] for r in _read(spark, root, "merged").collect()}


def _merge(spark: SparkSession, root: str, batches: dict[str, int], lines: DataFrame, util: DataFrame, log: DataFrame,
           batch_of: Column | None, horizon_days: int) -> None:
    """Merge ``batches`` (id: rows), whose rows the inputs hold, in one step.

    ``batch_of`` gives a row's batch from its ``received`` day; None if there is one batch only.
    """
    batch = F.lit(next(iter(batches))) if batch_of is None else batch_of

    def received(rows: DataFrame, day: Column) -> DataFrame:
        return rows.withColumn("received", day).withColumn(BATCH, batch).drop("received")

    flights = received(SN.flight_profile(lines), F.to_date("landed_at"))
    _replace(flights.select(*SN.FLIGHT_COLUMNS, F.trunc("first_day", "month").alias(MONTH), BATCH), root, "flights")
    _replace(received(U.coerce_utilization(util), F.col(S.DAY)).withColumn(MONTH, F.trunc(S.DAY, "month")),
             root, "utilization")
    _replace(received(M.unscheduled_events(log), F.col("event_day")), root, "events")

    def new(name: str) -> DataFrame:
        return _read(spark, root, name).where(F.col(BATCH).isin(list(batches)))

    first = F.trunc(F.date_sub("event_day", horizon_days), "month")
    reached = new("events").select(
        F.explode(F.sequence(first, F.trunc("event_day", "month"), F.expr("interval 1 month"))).alias(MONTH))
    # At most as many as the calendar has months.
    months = [r[MONTH] for r in new("flights").select(MONTH).union(new("utilization").select(MONTH)).union(reached)
              .where(F.col(MONTH).isNotNull()).distinct().collect()]
    in_months = F.col(MONTH).isin(months)
    sensor = SN.daily_sensor_avg(_read(spark, root, "flights").where(in_months).dropDuplicates(["file_name"]))
    kpis = (
        _read(spark, root, "utilization").where(in_months).groupBy(*S.KEYS)
        .agg(F.sum("fh").alias("FH"), F.sum("fc").alias("FC"), F.sum("dm").alias("DM"))
    )
    fresh = L.label_keys(MX.join_kpis_sensors(kpis, sensor), _read(spark, root, "events"), horizon_days)
    _replace(fresh.select(*MX.MATRIX_COLUMNS, F.trunc(S.DAY, "month").alias(MONTH)), root, "matrix")
    _replace(spark.createDataFrame([(n, b) for b, n in batches.items()], SCHEMAS["merged"]), root, "merged")


def merge_batch(spark: SparkSession, batch_id: str, lines: DataFrame, util: DataFrame, log: DataFrame,
                root: str, horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    """Merge one batch, of rows of any days, into the tables at ``root``; returns the matrix.

    An id that was merged before changes nothing.
    """
    root = root.rstrip("/")
    if batch_id not in merged_batches(spark, root):
        _merge(spark, root, {batch_id: lines.count() + util.count() + log.count()}, lines, util, log, None, horizon_days)
    return stored_matrix(spark, root)


def day_batches(lines: DataFrame, util: DataFrame, log: DataFrame) -> dict[datetime.date, int]:
    """All days present in the input, in order, with their number of rows.

    Only the dates are read.  Rows are never taken back, so a day has changed
    exactly when it has more of them.
    """
    days = (
        lines.select(F.to_date("landed_at").alias("d"))
        .unionAll(util.select("timeid")).unionAll(log.select(F.to_date("starttime")))
    )
    return {r["d"]: r["count"] for r in sorted(days.where("d is not null").groupBy("d").count().collect())}


def _on_days(col: str, days: list[datetime.date]) -> Column:
    """A filter on a time column that a scan can apply, then the exact days."""
    start = datetime.datetime.combine(days[0], datetime.time())
    end = datetime.datetime.combine(days[-1], datetime.time()) + datetime.timedelta(days=1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)) & F.to_date(col).isin(days)


def upsert_batches(spark: SparkSession, lines: DataFrame, util: DataFrame, log: DataFrame,
                   root: str, horizon_days: int = S.HORIZON_DAYS, catch_up: int = 1) -> DataFrame:
    """Merge the input, one batch per day, into the tables at ``root``; returns the matrix.

    The input holds all rows received so far.  Days whose rows were merged are
    skipped; a day that has gained rows since is merged again.  ``catch_up`` is
    how many waiting batches one merge may take; 1 merges them one at a time.
    """
    root = root.rstrip("/")
    done = merged_batches(spark, root)
    pending = {day: n for day, n in day_batches(lines, util, log).items() if done.get(day.isoformat()) != n}
    waiting = list(pending)
    for i in range(0, len(waiting), max(catch_up, 1)):
        days = waiting[i:i + max(catch_up, 1)]
        _merge(spark, root, {day.isoformat(): pending[day] for day in days},
               lines.where(_on_days("landed_at", days)), util.where(F.col("timeid").isin(days)),
               log.where(_on_days("starttime", days)), F.date_format("received", "yyyy-MM-dd"), horizon_days)
    return stored_matrix(spark, root)


# A backlog is merged a month of daily batches at a time.
BACKLOG_STEP = 31


def upsert_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix of the tables in ``folder``, kept in tables of this application."""
    root = W.job_folder(spark, "upsert") + "/" + hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return upsert_batches(
        spark, T.sensor_lines(spark, folder), T.utilization(spark, folder),
        T.maintenance_log(spark, folder), root, catch_up=BACKLOG_STEP,
    )
