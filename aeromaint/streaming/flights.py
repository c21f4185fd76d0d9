"""Flights kept current while sensor lines stream in.

Sensor lines arrive in about landing order; the lines of a file may be split
over several micro-batches, a file recorded twice repeats its rows, and files
can land long after newer ones.  Nothing is dropped for being late: every
micro-batch adds its lines to a stored table, and the files it touches are
then computed anew by the same code as in the batch jobs.  All lines of a file
land at once, so only the landing days of the micro-batch are read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeromaint.operators import sensors as SN

LANDED_DAY = "landed_day"


def keep_lines(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Store a micro-batch's lines and return them; a replayed micro-batch replaces its own."""
    days, own = batch.withColumn(LANDED_DAY, F.to_date("landed_at")), f"{folder}/batch_id={batch_id:09d}"
    days.write.mode("overwrite").partitionBy(LANDED_DAY).parquet(own)
    schema = T.StructType([*batch.schema.fields, T.StructField(LANDED_DAY, T.DateType())])
    return batch.sparkSession.read.schema(schema).parquet(own)


def touched_flights(kept: DataFrame, folder: str) -> DataFrame:
    """Flight rows, from all their stored lines, of the files in ``kept``, a stored micro-batch."""
    days = [r[0] for r in kept.select(LANDED_DAY).distinct().collect()]
    stored = kept.sparkSession.read.schema(kept.schema).parquet(folder).where(F.col(LANDED_DAY).isin(days))
    names = kept.select("file_name").distinct()
    return SN.flight_summary(stored.join(names, "file_name", "left_semi").drop(LANDED_DAY))
