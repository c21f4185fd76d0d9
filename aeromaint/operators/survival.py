"""How long aircraft stay free of unscheduled events.

A day whose next event lies beyond the end of the log is not a day without an
event: it is known to be free of one only up to that end.  The estimate counts
such days as long as they can be followed and leaves them out afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromaint import schema as S


def event_free_survival(next_events: DataFrame, log_end: dt.date | None) -> DataFrame:
    """Per number of days ``t`` after which events come: days still followed, events and the share free of one so far.

    ``next_events`` is the result of ``days_to_next_event``; ``log_end`` the last
    day of the log.  Days are first counted per length of follow-up, so the windows
    see at most one row per day of the calendar.
    """
    met = F.col("days_to_next").isNotNull()
    followed = next_events.select(
        met.alias("met"), F.coalesce("days_to_next", F.datediff(F.lit(log_end).cast("date"), S.DAY)).alias("t")
    ).where("t >= 0")
    lengths = followed.groupBy("t").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("met"), True)).alias("n_events"))
    at_risk = lengths.withColumn("n_at_risk", F.sum("n").over(Window.orderBy(F.desc("t")))).where("n_events > 0")
    so_far = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select(
        "t", "n_at_risk", "n_events", F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(so_far).alias("survival"))
