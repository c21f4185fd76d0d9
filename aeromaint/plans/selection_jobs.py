"""Compare kinds of classifier and save the best one, trained on all days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import labels as L
from aeromaint.operators import maintenance as M
from aeromaint.operators import model as MD
from aeromaint.operators import selection as SL
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.plans import trend_jobs
from aeromaint.sources import models as MS
from aeromaint.sources import tables as T
from aeromaint.sources import workspace as W

REPORT = "model string, features string, n_rows bigint, auc double, chosen boolean"


def select_best(matrix: DataFrame, history: DataFrame, out_folder: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Compare all candidates; ``rows`` (their input) and ``model`` (the best) go under ``out_folder``."""
    spark = matrix.sparkSession
    rows = SL.with_history(matrix, history).join(SL.aircraft_groups(matrix, seed), S.AIRCRAFT)
    MD.laid_out_by_key(rows, matrix.count()).write.parquet(f"{out_folder}/rows")
    stored = spark.read.parquet(f"{out_folder}/rows")
    report = SL.compare_candidates(stored, seed)
    model, features = next(one[:2] for one in report if one[-1])
    MS.save_model(SL.fit_candidate(stored, MD.fit_label_indexer(stored), model, features, seed), f"{out_folder}/model")
    return spark.createDataFrame(report, REPORT)


def select_model(spark: SparkSession, folder: str) -> DataFrame:
    return select_best(
        MJ.build_matrix(spark, folder), trend_jobs.history_features(spark, folder), W.new_folder(spark, "selection"))


def compare_subsystems(matrix: DataFrame, history: DataFrame, log: DataFrame, out_folder: str,
                       seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Per subsystem with unscheduled events: how many, the days before them, and how well these can be foretold.

    The days with their features are stored once under ``out_folder``, and each
    subsystem brings its own labels.  An aircraft has a few dozen subsystems.
    """
    spark = matrix.sparkSession
    groups = SL.aircraft_groups(matrix, seed)
    if groups.select("group").distinct().count() < SL.GROUPS:
        raise ValueError(f"comparing subsystems needs at least {SL.GROUPS} aircraft")
    rows = SL.with_history(matrix.drop(S.LABEL), history).join(groups, S.AIRCRAFT)
    rows.write.parquet(out_folder)
    days, n_days = spark.read.parquet(out_folder), matrix.count()
    events = {r["subsystem"]: r["n"] for r in log.where(F.col("kind").isin(S.UNSCHEDULED_KINDS) & F.col("subsystem").isNotNull())
              .groupBy("subsystem").agg(F.countDistinct("maintenanceid").alias("n")).collect()}

    def judge(subsystem: str) -> tuple[str, int, int, float | None]:
        labelled = L.label_keys(days, M.unscheduled_events(log, subsystem))
        kept = MD.laid_out_by_key(labelled, n_days).persist()
        try:
            return subsystem, events[subsystem], *SL.subsystem_area(kept, seed)
        finally:
            kept.unpersist()

    judged = SL.side_by_side(spark, judge, sorted(events))
    return spark.createDataFrame(judged, "subsystem string, n_events bigint, n_maintenance bigint, auc double")


def predictable_subsystems(spark: SparkSession, folder: str) -> DataFrame:
    return compare_subsystems(
        MJ.build_matrix(spark, folder), trend_jobs.history_features(spark, folder), T.maintenance_log(spark, folder),
        W.new_folder(spark, "subsystems"))
