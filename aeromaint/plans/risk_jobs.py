"""Jobs that turn the backtest's scores into probabilities and inspection plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeromaint.operators import calibration as C
from aeromaint.plans import backtest_jobs as BJ
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.sources import workspace as W


def calibrate(spark: SparkSession, run: BJ.Backtest, out_folder: str) -> DataFrame:
    """Calibrated ``days`` of a backtest and their monthly ``errors``, written under ``out_folder``."""
    scored = C.scored_days(run.predictions)
    C.outcomes_by_score(scored).write.parquet(f"{out_folder}/outcomes")
    outcomes = spark.read.parquet(f"{out_folder}/outcomes")
    C.calibrate(scored, outcomes, [m for m, model in run.models.items() if model]).write.parquet(f"{out_folder}/days")
    days = spark.read.parquet(f"{out_folder}/days")
    C.squared_errors(days).write.parquet(f"{out_folder}/errors")
    return days


def calibrate_risk(spark: SparkSession, folder: str) -> DataFrame:
    return calibrate(spark, BJ.backtest_run(spark, folder), W.new_folder(spark, "calibration"))


def plan_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked aircraft of every day are kept as a table."""
    out = W.new_folder(spark, "inspections")
    C.ranked_days(C.scored_days(BJ.backtest_run(spark, folder).predictions)).write.parquet(out)
    return C.inspections(spark.read.parquet(out), MJ.unscheduled_events(spark, folder))
