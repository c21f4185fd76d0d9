"""Turning the trees' scores into probabilities that hold true.

The share of training rows in a tree's leaf is a poor probability for aircraft
and months that the tree has not seen.  A non-decreasing curve, fitted to how
earlier scores turned out, corrects it without changing the ranking.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import trends as TR


def scored_days(predictions: DataFrame) -> DataFrame:
    """The days that a model of the time scored: keys, month, label and ``p_tree``."""
    return predictions.where(F.col("p_maintenance").isNotNull()).select(
        *S.KEYS, "month", S.LABEL, F.col("p_maintenance").alias("p_tree"))


def happened() -> F.Column:
    return (F.col(S.LABEL) == S.MAINTENANCE).cast("double")


def outcomes_by_score(scored: DataFrame) -> DataFrame:
    """Rows and share of Maintenance per day and score: a row per day and leaf, however large the fleet."""
    return scored.groupBy(S.DAY, "p_tree").agg(F.count("*").cast("double").alias("n"), F.avg(happened()).alias("share"))


def calibrate(scored: DataFrame, outcomes: DataFrame, months: list[dt.date]) -> DataFrame:
    """Adds ``p_calibrated``, read off a curve fitted for each month to what was settled before it.

    The curve is the non-decreasing function of the score with the least squared
    error, straight between scores and constant beyond them; null where no score
    was settled yet.  ``outcomes`` should be a stored table: it is read once a month.
    """
    parts = [scored.limit(0).withColumn("p_calibrated", F.lit(None).cast("double"))]
    for month in months:
        settled = outcomes.where(F.col(S.DAY) < F.lit(month - dt.timedelta(days=S.HORIZON_DAYS)))
        by_score = settled.groupBy("p_tree").agg(
            F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("share"))
        rows = scored.where(F.col("month") == F.lit(month))
        if by_score.isEmpty():
            parts.append(rows.withColumn("p_calibrated", F.lit(None).cast("double")))
        else:
            curve = IsotonicRegression(
                featuresCol="p_tree", labelCol="share", weightCol="n", predictionCol="p_calibrated").fit(by_score)
            parts.append(curve.transform(rows))
    return reduce(DataFrame.unionByName, parts)


def squared_errors(calibrated: DataFrame) -> DataFrame:
    """Per month the mean squared error of both probabilities, over the days that have both."""
    def error(p: str):
        return F.avg((F.col(p) - happened()) ** 2)

    return calibrated.where(F.col("p_calibrated").isNotNull()).groupBy("month").agg(
        F.count("*").alias("n_days"), error("p_tree").alias("error_tree"), error("p_calibrated").alias("error_calibrated"))


def ranked_days(scored: DataFrame) -> DataFrame:
    """Adds each aircraft's ``rank`` by score on its day, riskiest first; a day has one row per aircraft of the fleet."""
    riskiest = Window.partitionBy(S.DAY).orderBy(F.desc("p_tree"), S.AIRCRAFT)
    return scored.withColumn("rank", F.row_number().over(riskiest))


def inspections(ranked: DataFrame, events: DataFrame, horizon_days: int = S.HORIZON_DAYS) -> DataFrame:
    """What crews would meet by inspecting the ``k`` riskiest aircraft every day, for every k.

    An event is caught when its aircraft was inspected on one of the days it makes
    positive.  So its best rank on these days tells from which k on it is caught.
    """
    best = (TR.lead_days(events, horizon_days).join(ranked.select(*S.KEYS, "rank"), S.KEYS)
            .groupBy("maintenanceid").agg(F.min("rank").alias("rank")))
    caught = best.groupBy("rank").agg(F.count("*").alias("caught"))
    ranks = ranked.groupBy("rank").agg(F.count("*").alias("days")).join(caught, "rank", "left").fillna(0, ["caught"])
    # One row per aircraft of the fleet at most.
    upto = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = ranks.select(
        F.col("rank").alias("k"), F.sum("days").over(upto).alias("n_inspections"),
        F.sum("caught").over(every).alias("n_events"), F.sum("caught").over(upto).alias("n_caught"))
    return counts.withColumn("share_caught", F.when(F.col("n_events") > 0, F.col("n_caught") / F.col("n_events")))
