"""Utilization loads and the reversals that take them back.

The warehouse corrects a load by a second row with the measures negated.  Pairs
are matched by counting: among equal loads it does not matter which one goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["flighthours", "flightcycles", "delayedminutes"]
KEY = ["aircraftid", "timeid", *MEASURES]


def _any(condition) -> F.Column:
    met = F.lit(False)
    for measure in MEASURES:
        met = met | F.coalesce(condition(F.col(measure)), F.lit(False))
    return met


def is_reversal() -> F.Column:
    """At least one measure is below zero and none above."""
    return _any(lambda m: m < 0) & ~_any(lambda m: m > 0)


def _turned(rows: DataFrame) -> DataFrame:
    """The measures of reversals with the other sign, those of loads as they are."""
    return rows.withColumns({
        m: F.when(F.col("reversal"), -F.col(m)).otherwise(F.col(m)).cast(rows.schema[m].dataType) for m in MEASURES})


def _by_load(util: DataFrame) -> DataFrame:
    """Rows with ``reversal``, and a reversal's measures turned into those of the load it cancels."""
    return _turned(util.withColumn("reversal", is_reversal()))


def reversal_counts(util: DataFrame) -> DataFrame:
    """Per aircraft, day and measures: loads, reversals, pairs of both, and what is left of either."""
    counts = _by_load(util).groupBy(*KEY).agg(
        F.count(F.when(~F.col("reversal"), True)).alias("n_loads"),
        F.count(F.when(F.col("reversal"), True)).alias("n_reversals"))
    pairs = F.least("n_loads", "n_reversals")
    return counts.select("*", pairs.alias("n_cancelled"), (F.col("n_loads") - pairs).alias("n_standing"),
                         (F.col("n_reversals") - pairs).alias("n_unmatched"))


def without_cancelled(util: DataFrame) -> DataFrame:
    """The utilization rows without the pairs that cancel each other, columns unchanged.

    Equal rows are counted first.  The window then passes over the different rows
    of one load, few however often each was delivered, and takes the cancelled
    number from the first of them.
    """
    different = util.groupBy(*util.columns).agg(F.count("*").alias("_copies"))
    keyed = _by_load(different)
    load = Window.partitionBy(*KEY)
    others = [c for c in util.columns if c not in KEY]
    earlier = Window.partitionBy(*KEY, "reversal").orderBy(F.lit(0), *others).rowsBetween(Window.unboundedPreceding, -1)
    copies, zero = F.col("_copies"), F.lit(0)
    pairs = F.least(*(F.sum(F.when(side, copies).otherwise(0)).over(load)
                      for side in (F.col("reversal"), ~F.col("reversal"))))
    gone = F.least(copies, F.greatest(pairs - F.coalesce(F.sum(copies).over(earlier), zero), zero))
    left = keyed.withColumn("_left", (copies - gone).cast("int")).where("_left > 0")
    return _turned(left).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_left")))).select(*util.columns)
