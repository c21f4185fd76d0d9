"""Reading corpus tables and cutting lineage between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeromaint.sources import workspace


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read again.

    Later steps then read files that every executor can open instead of
    computing their input anew, also after an executor was lost.
    """
    spark = df.sparkSession
    path = workspace.new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
