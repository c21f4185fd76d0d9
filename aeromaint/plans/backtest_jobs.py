"""Testing the maintenance model as it would have been used.

For every month a tree is trained on days whose label was settled before the
month began, and judged on the month itself.  The number of trees is the number
of months; each is trained by Spark on all its rows.  Within one application
the trees of a source folder are trained once and serve every job here.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import labels as L
from aeromaint.operators import model as MD
from aeromaint.operators import scoring as SC
from aeromaint.operators import trends as TR
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.sources import tables as T
from aeromaint.sources import workspace as W


@dataclass
class Backtest:
    models: dict[dt.date, PipelineModel | None]  # by first day of the month; None: a label was missing
    predictions: DataFrame  # every matrix day: month, n_train, label, verdict, p_maintenance


_BACKTESTS: dict[tuple[str, str, str], Backtest] = {}


def _in_month(month: dt.date):
    return F.trunc(S.DAY, "month") == F.lit(month)


def past_model(matrix: DataFrame, month: dt.date, n_train: int) -> PipelineModel:
    """A tree trained on the days whose seven-day label ends before ``month``.

    Rows are laid out by their keys, so that later data, which may change how
    the matrix is stored, never changes the tree.
    """
    past = matrix.where(F.col(S.DAY) < F.lit(month - dt.timedelta(days=S.HORIZON_DAYS)))
    rows = MD.laid_out_by_key(past, n_train)
    return MD.fit_model(rows, MD.fit_label_indexer(rows))


def backtest(spark: SparkSession, matrix: DataFrame, out_folder: str) -> Backtest:
    """Train one tree per month of ``matrix`` and write each day's prediction under ``out_folder``."""
    # One row per calendar day and label.
    counts = [(r[S.DAY], r[S.LABEL], r["count"]) for r in matrix.groupBy(S.DAY, S.LABEL).count().collect()]
    models: dict[dt.date, PipelineModel | None] = {}
    for month in sorted({day.replace(day=1) for day, _, _ in counts}):
        past = [(label, n) for day, label, n in counts if day + dt.timedelta(days=S.HORIZON_DAYS) < month]
        n_train = sum(n for _, n in past)
        trainable = {label for label, _ in past} == set(S.LABELS)
        models[month] = past_model(matrix, month, n_train) if trainable else None
        rows = matrix.where(_in_month(month)).withColumnRenamed(S.LABEL, "true_label")
        _scored(rows, models[month]).select(
            *S.KEYS, F.lit(month).alias("month"), F.lit(n_train).cast("long").alias("n_train"),
            F.col("true_label").alias(S.LABEL), MD.VERDICT, "p_maintenance",
        ).write.mode("append").parquet(out_folder)
    if not models:
        none = matrix.limit(0).selectExpr(*S.KEYS, "day as month", "0L as n_train", S.LABEL, f"label as {MD.VERDICT}",
                                           "0D as p_maintenance")
        return Backtest(models, none)
    return Backtest(models, spark.read.parquet(out_folder))


def _scored(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model:
        return MD.predict(model, rows)
    return rows.withColumns({MD.VERDICT: F.lit(None).cast("string"), "p_maintenance": F.lit(None).cast("double")})


def backtest_run(spark: SparkSession, folder: str) -> Backtest:
    """The backtest of the tables in ``folder``, made again once they have changed."""
    tag = T.contents_tag(spark, folder, [S.SENSOR_LINES, S.UTILIZATION, S.MAINTENANCE_LOG])
    key = (spark.sparkContext.applicationId, folder, tag)
    if key not in _BACKTESTS:
        _BACKTESTS[key] = backtest(spark, MJ.build_matrix(spark, folder), W.new_folder(spark, "backtest"))
    return _BACKTESTS[key]


def monthly_metrics(predictions: DataFrame) -> DataFrame:
    """Per month: rows, warnings, hits, accuracy, precision and recall."""
    warned, true = F.col(MD.VERDICT) == S.MAINTENANCE, F.col(S.LABEL) == S.MAINTENANCE
    counts = predictions.groupBy("month", "n_train").agg(
        F.count("*").alias("n_validation"),
        F.count(F.when(true, True)).alias("n_maintenance"),
        F.count(MD.VERDICT).alias("n_scored"),
        F.count(F.when(warned, True)).alias("warned"),
        F.count(F.when(warned & true, True)).alias("hits"),
        F.count(F.when(F.col(MD.VERDICT) == F.col(S.LABEL), True)).alias("correct"),
    )
    has_model = F.col("n_scored") > 0
    return counts.select(
        "month", "n_train", "n_validation", "n_maintenance",
        F.when(has_model, F.col("warned")).alias("n_warned"),
        F.when(has_model, F.col("hits")).alias("n_hits"),
        F.when(has_model, F.col("correct") / F.col("n_validation")).alias("accuracy"),
        F.when(F.col("warned") > 0, F.col("hits") / F.col("warned")).alias("precision"),
        F.when(has_model & (F.col("n_maintenance") > 0), F.col("hits") / F.col("n_maintenance")).alias("recall"),
    )


def warnings_by_event(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per event: its lead days, those scored and warned of, and the earliest warning."""
    warned = F.col(MD.VERDICT) == S.MAINTENANCE
    found = pairs.groupBy("maintenanceid").agg(
        F.count("*").alias("n_days"),
        F.count(MD.VERDICT).alias("n_scored"),
        F.count(F.when(warned, True)).alias("n_warned"),
        F.max(F.when(warned, F.datediff("event_day", S.DAY))).alias("lead_days"),
    )
    once = events.dropDuplicates(["maintenanceid"]).select("maintenanceid", S.AIRCRAFT, "event_day")
    return once.join(found, "maintenanceid", "left").fillna(0, ["n_days", "n_scored", "n_warned"])


def audit(answers: DataFrame, events: DataFrame, log_end: dt.date | None) -> DataFrame:
    """Adds what came true within the horizon, ``open`` where the log ends too
    early to tell, and whether the verdict was right."""
    positive = L.positive_keys(events).select(
        F.col(S.AIRCRAFT).alias("aircraft"), S.DAY, F.lit(True).alias("positive")
    )
    end = F.lit(log_end).cast("date")
    outcome = (
        F.when(F.col("positive"), S.MAINTENANCE)
        .when(end.isNull() | (F.date_add(S.DAY, S.HORIZON_DAYS) > end), "open")
        .otherwise(S.NON_MAINTENANCE)
    )
    return (
        answers.join(positive, SC.REQUEST_KEY, "left")
        .withColumn("outcome", outcome)
        .withColumn("correct", F.when(F.col("outcome") != "open", F.col(MD.VERDICT) == F.col("outcome")))
        .select("requestid", "aircraft", S.DAY, MD.VERDICT, "outcome", "correct")
    )


# -- registered jobs ------------------------------------------------------------

def backtest_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_metrics(backtest_run(spark, folder).predictions)


def event_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs of event and lead day are kept as a table."""
    events = MJ.unscheduled_events(spark, folder)
    out = W.new_folder(spark, "event-warnings")
    predictions = backtest_run(spark, folder).predictions.select(*S.KEYS, MD.VERDICT)
    TR.lead_days(events, S.HORIZON_DAYS).join(predictions, S.KEYS).write.parquet(out)
    return warnings_by_event(events, spark.read.parquet(out))


def audit_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers are written to ``answers``, the share of right ones per month to ``accuracy`` beside it."""
    out = W.new_folder(spark, "audit")
    requests = SC.request_features(
        T.scoring_requests(spark, folder), T.sensor_lines(spark, folder), T.utilization(spark, folder)
    )
    requests.where(F.col("status") == S.STATUS_OK).select(
        "requestid", "aircraft", S.DAY, *S.FEATURES
    ).write.parquet(f"{out}/features")
    asked = spark.read.parquet(f"{out}/features")
    keys = asked.select("aircraft", S.DAY, *S.FEATURES).dropDuplicates(SC.REQUEST_KEY)
    verdicts = keys.limit(0).select("aircraft", S.DAY, F.lit(None).cast("string").alias(MD.VERDICT))
    for month, model in backtest_run(spark, folder).models.items():
        if model:
            scored = MD.predict(model, keys.where(_in_month(month)))
            verdicts = verdicts.unionByName(scored.select("aircraft", S.DAY, MD.VERDICT))
    log = T.maintenance_log(spark, folder)
    log_end = log.agg(F.max(F.to_date("starttime"))).first()[0]
    answers = asked.join(verdicts, SC.REQUEST_KEY, "left")
    audit(answers, MJ.unscheduled_events(spark, folder), log_end).write.parquet(f"{out}/answers")
    audited = spark.read.parquet(f"{out}/answers")
    audited.groupBy(F.trunc(S.DAY, "month").alias("month")).agg(
        F.avg(F.col("correct").cast("int")).alias("share_correct"), F.count("correct").alias("n_judged")
    ).write.parquet(f"{out}/accuracy")
    return audited
