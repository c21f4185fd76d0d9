"""Extraction of the two database tables and a count of what arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.sources import databases as DB
from aeromaint.sources import tables as T


def source_counts(utilization: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Rows and distinct keys of each extracted table, in one row per table."""
    u = utilization.agg(
        F.lit(S.UTILIZATION).alias("source"),
        F.count("*").alias("n_rows"),
        F.count_distinct("aircraftid", "timeid").alias("n_keys"),
    )
    m = maintenance.agg(
        F.lit(S.MAINTENANCE_LOG).alias("source"),
        F.count("*").alias("n_rows"),
        F.count_distinct("maintenanceid").alias("n_keys"),
    )
    return u.unionByName(m)


def load(spark: SparkSession, utilization: DB.Source, maintenance: DB.Source) -> DataFrame:
    """Read both tables through their own connections and count them."""
    return source_counts(DB.read_source(spark, utilization), DB.read_source(spark, maintenance))


def load_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The extraction over table copies stored as Parquet in ``folder``."""
    util = DB.Source("parquet", {"path": T.table_path(folder, S.UTILIZATION)})
    log = DB.Source("parquet", {"path": T.table_path(folder, S.MAINTENANCE_LOG)})
    return load(spark, util, log)
