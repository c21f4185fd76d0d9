"""Readers for the four source tables stored as Parquet in one folder.

Each reader selects only the columns the jobs use, so the scan's
``ReadSchema`` stays narrow and filters written downstream are pushed into
the Parquet reader by Catalyst.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from aeromaint import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of a sensor file: file_name, line_no, line, landed_at."""
    return read_table(spark, folder, S.SENSOR_LINES).select(
        "file_name", "line_no", "line", "landed_at"
    )


def utilization(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.UTILIZATION)


def maintenance_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.MAINTENANCE_LOG)


def scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, S.REQUESTS)


def stored_by_key(df: DataFrame, table: str, folder: str, buckets: int = 200) -> DataFrame:
    """``df`` stored as the catalog table ``table`` in ``folder``, bucketed and sorted by aircraft and day.

    Tables with equal ``buckets`` are joined and grouped by aircraft and day without
    a shuffle, run after run.
    """
    (df.write.mode("overwrite").format("parquet").option("path", folder)
     .bucketBy(buckets, *S.KEYS).sortBy(*S.KEYS).saveAsTable(table))
    return df.sparkSession.table(table)


def contents_tag(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A digest of the named tables' files: their paths, sizes and times of change.

    Equal tags mean that nothing was written in between, so results made from
    the tables still hold.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        store = path.getFileSystem(conf)
        found = []
        waiting = [path]
        while waiting:
            for status in store.listStatus(waiting.pop()):
                if status.isDirectory():
                    waiting.append(status.getPath())
                else:
                    found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        digest.update(repr((name, sorted(found))).encode())
    return digest.hexdigest()[:16]
