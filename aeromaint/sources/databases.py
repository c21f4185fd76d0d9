"""Reading the warehouse and maintenance tables from their databases.

The caller supplies every connection setting; nothing about a host, user or
password lives in code.  Reads are split into ranges of a numeric column so
that executors pull a table in parallel, and Catalyst pushes the filters
and column lists that later steps apply (the target subsystem and kinds,
the requested keys) into the database's own query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Source:
    """Where a table comes from: a Spark data source format and its options.

    ``format`` is ``"jdbc"`` for a database (options: url, dbtable, user,
    password, driver, ...), or a file format such as ``"parquet"`` with a
    ``path`` option.  For JDBC, ``partition_column`` with ``lower_bound``,
    ``upper_bound`` and ``num_partitions`` splits the read into ranges.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    reader = spark.read.format(source.format).options(**source.options)
    if source.format == "jdbc" and source.partition_column:
        if source.lower_bound is None or source.upper_bound is None or not source.num_partitions:
            raise ValueError("a partitioned JDBC read needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", source.partition_column)
            .option("lowerBound", str(source.lower_bound))
            .option("upperBound", str(source.upper_bound))
            .option("numPartitions", str(source.num_partitions))
        )
    return reader.load()


def jdbc_source(url: str, table: str, *, user: str | None = None, password: str | None = None,
                driver: str | None = None, partition_column: str | None = None,
                lower_bound: int | None = None, upper_bound: int | None = None,
                num_partitions: int | None = None, **extra: str) -> Source:
    """A JDBC table source from caller-supplied connection settings."""
    options = {"url": url, "dbtable": table, **extra}
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if driver is not None:
        options["driver"] = driver
    return Source("jdbc", options, partition_column, lower_bound, upper_bound, num_partitions)


UTILIZATION_COLUMNS = ["aircraftid", "timeid", "flighthours", "flightcycles", "delayedminutes"]
MAINTENANCE_COLUMNS = ["maintenanceid", "aircraftregistration", "starttime", "subsystem", "kind"]


def read_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """The warehouse utilization table, narrowed to the columns the features use;
    the column list reaches the database's SELECT."""
    return read_source(spark, source).select(*UTILIZATION_COLUMNS)


def read_maintenance_log(spark: SparkSession, source: Source) -> DataFrame:
    """The maintenance log, narrowed to the columns the label uses.  Filters
    applied downstream, such as the target subsystem and kinds, are pushed into
    the database's WHERE clause by Spark."""
    return read_source(spark, source).select(*MAINTENANCE_COLUMNS)
