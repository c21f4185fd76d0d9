"""A lake of sensor data: readings by day, rejected lines and files.

Three plain Parquet tables under one folder, each partitioned by ``day`` (the
day in the file's name) and ``load`` (the run that added it):

* ``readings``: typed readings with a usable value;
* ``rejected``: every other data line, with the reason;
* ``files``: one row per file with its header and counts.

A load adds the files that are not in ``files`` yet, whenever they landed, and
writes that table last.  A load that stopped half-way is not listed there, and
the next one writes in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.functions import parsing as P
from aeromaint.operators import sensors as SN
from aeromaint.sources import tables as T
from aeromaint.sources import workspace as W

LOAD = "load"
SCHEMAS = {
    "readings": "file_name string, line_no int, aircraft_id string, date_text string, reading_time timestamp_ntz, "
                f"value double, {LOAD} int, {S.DAY} date",
    "rejected": f"file_name string, line_no int, line string, reason string, {LOAD} int, {S.DAY} date",
    "files": "file_name string, header string, has_date_value boolean, n_lines bigint, n_repeated bigint, "
             f"name_ok boolean, landed_at timestamp_ntz, {LOAD} int, {S.DAY} date",
}


def lake_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """One of the three tables; a filter on ``day`` reads that day's partitions only."""
    if not W.folder_exists(spark, f"{lake}/{name}"):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{lake}/{name}")


def load_lines(spark: SparkSession, lines: DataFrame, lake: str) -> DataFrame:
    """Add the files of ``lines`` that the lake lacks; returns ``day_counts``.

    The copies of a file that was recorded twice land together.  Loading the same
    lines again changes nothing.
    """
    lake = lake.rstrip("/")
    known = lake_table(spark, lake, "files").select("file_name", LOAD)
    load = (known.agg(F.max(LOAD)).first()[0] or 0) + 1
    fresh = lines.join(known.select("file_name"), "file_name", "left_anti")
    if fresh.isEmpty():
        return day_counts(spark, lake)

    def add(rows: DataFrame, name: str) -> None:
        dated = rows.withColumn(S.DAY, P.day_from_filename("file_name"))
        # Days are brought together, and a very busy one is split.
        dated.hint("rebalance", S.DAY).write.mode("overwrite").partitionBy(S.DAY).parquet(f"{lake}/{name}/{LOAD}={load}")

    # The lines are read and bound to their headers once for both tables.
    parsed = W.new_folder(spark, "parsed-lines")
    SN.bind_fields(fresh).write.parquet(parsed)
    bound = spark.read.parquet(parsed)
    add(SN.typed_readings(bound).where("value is not null"), "readings")
    add(SN.rejected_lines(bound), "rejected")
    add(SN.sensor_file_catalog(fresh), "files")
    return day_counts(spark, lake)


def day_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Per day what the three tables hold: files, lines, readings, rejected lines and copies left out."""
    def rows(name: str, count: str) -> DataFrame:
        return lake_table(spark, lake, name).groupBy(S.DAY).agg(F.count("*").alias(count))

    files = lake_table(spark, lake, "files").groupBy(S.DAY).agg(
        F.count("*").alias("n_files"), F.sum("n_lines").alias("n_lines"), F.sum("n_repeated").alias("n_copies"))
    parts = files.unionByName(rows("readings", "n_readings"), allowMissingColumns=True).unionByName(
        rows("rejected", "n_rejected"), allowMissingColumns=True)
    counts = ("n_files", "n_lines", "n_readings", "n_rejected", "n_copies")
    return parts.groupBy(S.DAY).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts))


def flights(spark: SparkSession, lake: str) -> DataFrame:
    """``flight_summary`` worked out from the lake alone.

    The first line with any text dates a flight, also if its value was rejected;
    such lines are bound to their header again.
    """
    files = lake_table(spark, lake, "files").select("file_name", "header")
    readings = lake_table(spark, lake, "readings").select("file_name", "line_no", "reading_time", "value")
    fields = F.split("line", S.SENSOR_SEPARATOR, -1)
    rejected = lake_table(spark, lake, "rejected").where("line != ''").join(files, "file_name").select(
        "file_name", "line_no",
        P.parse_reading_time(P.field_by_name(fields, "header", S.SENSOR_SEPARATOR, S.DATE_FIELD))
        .alias("reading_time"),
        F.lit(None).cast("double").alias("value"))
    per_file = readings.unionByName(rejected).groupBy("file_name").agg(
        F.min_by(F.to_date("reading_time"), "line_no").alias("first_day"),
        F.count("value").alias("n_values"), F.avg("value").alias("flight_avg"))
    return files.select("file_name").join(per_file, "file_name", "left").select(
        "file_name", P.aircraft_from_filename("file_name").alias(S.AIRCRAFT),
        P.day_from_filename("file_name").alias("name_day"), "first_day",
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"), "flight_avg")


def load_sensor_lake(spark: SparkSession, folder: str) -> DataFrame:
    return load_lines(spark, T.sensor_lines(spark, folder), W.new_folder(spark, "lake"))
