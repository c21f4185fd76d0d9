"""Jobs that train, save, describe and apply the maintenance model.

Training reads the matrix once into a reliable checkpoint under the
session's shared checkpoint folder, which cuts the long lineage back to the
sensor lines: the label indexer, the split histograms, the tree's passes and
the validation all read the checkpoint, and a lost executor re-reads it
instead of re-parsing the sensor files.

Within one application the model trained for a source folder and seed is
saved once and reused by every job that scores with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import model as MD
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.sources import matrix_csv as CSV
from aeromaint.sources import models as MS
from aeromaint.sources import tables as T
from aeromaint.sources import workspace as W

@dataclass
class TrainingRun:
    model: PipelineModel
    model_path: str
    matrix: DataFrame  # checkpointed matrix rows
    trained: MD.TrainedModel
    metrics: DataFrame


_RUNS: dict[tuple[str, str, str, int], TrainingRun] = {}


def checkpointed_matrix(spark: SparkSession, folder: str) -> DataFrame:
    W.checkpoint_root(spark)
    return MJ.matrix_plan(spark, folder).checkpoint(eager=True)


def train(spark: SparkSession, matrix: DataFrame, model_path: str,
          seed: int = S.DEFAULT_SEED) -> TrainingRun:
    """Train and validate on ``matrix``, save the model to ``model_path``.

    Five validation rows with their predictions are stored beside it, in
    ``<model_path>-preview``.
    """
    trained = MD.train_and_validate(matrix, seed)
    metrics = MD.validation_metrics(trained)
    MS.save_model(trained.model, model_path)
    MD.preview_validation(trained, 5).write.mode("overwrite").parquet(f"{model_path}-preview")
    return TrainingRun(trained.model, model_path, matrix, trained, metrics)


def training_run(spark: SparkSession, folder: str, seed: int = S.DEFAULT_SEED) -> TrainingRun:
    """The training run for the tables in ``folder``, made on first use in this
    application and again once the tables have changed."""
    tables = [S.SENSOR_LINES, S.UTILIZATION, S.MAINTENANCE_LOG]
    key = (spark.sparkContext.applicationId, folder, T.contents_tag(spark, folder, tables), seed)
    if key not in _RUNS:
        matrix = checkpointed_matrix(spark, folder)
        path = W.new_folder(spark, "models")
        _RUNS[key] = train(spark, matrix, path, seed)
    return _RUNS[key]


def saved_model(spark: SparkSession, folder: str, seed: int = S.DEFAULT_SEED) -> PipelineModel:
    """The saved model for ``folder``, loaded from its folder."""
    return MS.load_model(training_run(spark, folder, seed).model_path)


# -- registered jobs ------------------------------------------------------------

def label_index(spark: SparkSession, folder: str) -> DataFrame:
    return MD.label_index(MJ.matrix_plan(spark, folder))


def split_train_validation(spark: SparkSession, folder: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    matrix = checkpointed_matrix(spark, folder)
    return MD.split_train_validation(matrix, S.TRAIN_WEIGHT, seed).select(*S.KEYS, "is_train")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    matrix = checkpointed_matrix(spark, folder)
    index = MD.label_index(matrix).select(S.LABEL, "label_index")
    return (
        MD.assembler()
        .transform(matrix)
        .join(F.broadcast(index), S.LABEL, "left")
        .select(*S.KEYS, MD.feature_array(), S.LABEL, "label_index")
    )


def train_and_validate(spark: SparkSession, folder: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    return run_report(spark, training_run(spark, folder, seed))


def run_report(spark: SparkSession, run: TrainingRun) -> DataFrame:
    """One row: rows on each side of the split, validation metrics and the tree's size."""
    tree = MD.tree_of(run.model)
    counts = run.trained.split.agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("is_train"), True)).alias("n_train"),
    ).first()
    m = run.metrics.first()
    row = (
        counts["n_rows"], counts["n_train"], counts["n_rows"] - counts["n_train"],
        m["accuracy"], m["weighted_recall"], m["weighted_precision"], tree.depth, tree.numNodes,
    )
    return spark.createDataFrame(
        [row],
        "n_rows bigint, n_train bigint, n_validation bigint, accuracy double, "
        "weighted_recall double, weighted_precision double, tree_depth int, num_nodes int",
    )


def train_on_export(spark: SparkSession, export_folder: str, model_path: str,
                    seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Train, validate and save the model from an exported matrix folder alone.

    Its rows have no aircraft or day, so they are split by their values: equal
    rows land on one side, whatever the order of rows or files.  Unusable rows
    are dropped and counted.  Fewer than two distinct rows leave nothing to
    validate on, which is an error.
    """
    W.checkpoint_root(spark)
    typed, dropped = MD.load_typed(CSV.read_matrix_csv(spark, export_folder))
    run = train(spark, typed.checkpoint(), model_path, seed)
    report = run_report(spark, run)
    if report.where("n_validation = 0").count():
        raise ValueError("the export leaves no rows to validate on")
    return report.select(
        "n_rows", F.lit(dropped).cast("long").alias("n_dropped"), "n_train", "n_validation", "accuracy",
        "weighted_recall", "weighted_precision", "tree_depth", "num_nodes")


def train_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the matrix of ``folder``, then train on nothing but the export."""
    path = W.new_folder(spark, "exports")
    CSV.write_matrix_csv(checkpointed_matrix(spark, folder), path)
    return train_on_export(spark, path, W.new_folder(spark, "models"))


def validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return training_run(spark, folder).metrics


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    run = training_run(spark, folder)
    return MD.confusion_counts(run.trained.validation, S.LABELS)


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    return MD.model_summary(training_run(spark, folder).model)


def preview_predictions(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return MD.preview_validation(training_run(spark, folder).trained, n)


def majority_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    matrix = MJ.matrix_plan(spark, folder)
    return MD.majority_baseline(matrix)


def score_matrix_days(spark: SparkSession, folder: str) -> DataFrame:
    run = training_run(spark, folder)
    model = MS.load_model(run.model_path)
    scored = MD.predict(model, run.matrix.withColumnRenamed(S.LABEL, "_true"))
    return scored.select(
        *S.KEYS, F.col("_true").alias(S.LABEL), MD.VERDICT, "p_maintenance"
    )


def save_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    run = training_run(spark, folder)
    path = W.new_folder(spark, "saved-models")
    MS.save_model(run.model, path)
    loaded = MS.load_model(path)
    rows = run.matrix.select(*S.KEYS, *S.FEATURES)
    before = MD.predict(run.model, rows).select(*S.KEYS, *S.FEATURES,
                                                F.col(MD.VERDICT).alias("verdict_saved"))
    after = MD.predict(loaded, before).select(
        *S.KEYS, "verdict_saved", F.col(MD.VERDICT).alias("verdict_loaded")
    )
    return after.withColumn("same", F.col("verdict_saved") == F.col("verdict_loaded"))


def model_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return MD.feature_importance(training_run(spark, folder).model)


def tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    run = training_run(spark, folder)
    return MD.tree_rules(spark, run.model, run.model_path)


def export_matrix_csv(spark: SparkSession, folder: str) -> DataFrame:
    matrix = checkpointed_matrix(spark, folder)
    path = W.new_folder(spark, "exports")
    CSV.write_matrix_csv(matrix, path)
    return CSV.typed_export(CSV.read_matrix_csv(spark, path))


def load_matrix_typed(spark: SparkSession, folder: str) -> DataFrame:
    matrix = checkpointed_matrix(spark, folder)
    path = W.new_folder(spark, "exports")
    CSV.write_matrix_csv(matrix, path)
    typed, _dropped = MD.load_typed(CSV.read_matrix_csv(spark, path))
    return typed
