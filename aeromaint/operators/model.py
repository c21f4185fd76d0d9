"""Training, validation and scoring of the seven-day maintenance tree.

The model is a ``PipelineModel`` of four stages: a ``VectorAssembler`` of the
four features, the ``StringIndexerModel`` fitted on all matrix rows before
the split, the ``DecisionTreeClassificationModel`` and an ``IndexToString``
that decodes predictions through the indexer's own labels, so a verdict is
right whichever label is the more frequent.  Scoring needs no label column:
the indexer stage is skipped when its input is absent.

The split is by a hash of each row's key and a seed, which makes it
independent of partitioning and row order; its threshold is chosen from a
histogram of the hash so that the training share is as close to the
requested weight as the rows allow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromaint import schema as S

FEATURE_VECTOR = "features"
INDEXED_LABEL = "indexedLabel"
VERDICT = "verdict"

# Decision tree settings: Gini impurity, depth 5, 32 bins, one row per node
# at least and no minimum gain.
TREE_PARAMS = dict(impurity="gini", maxDepth=5, maxBins=32, minInstancesPerNode=1, minInfoGain=0.0)

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def cast_matrix(df: DataFrame) -> DataFrame:
    """Type a matrix read as text: FH and SensorAVG double, FC and DM int.

    FC and DM are read as numbers and truncated toward zero, so '3.0' gives
    3.  Adds ``usable``: false when a feature is not a finite number or an
    integer feature falls outside the int range.
    """
    def finite(c):
        d = F.col(c).try_cast("double")
        return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)

    def as_int(c):
        d = finite(c)
        return F.when(d.between(_INT_MIN, _INT_MAX), d.cast("int"))

    typed = df.select(
        finite("FH").alias("FH"),
        as_int("FC").alias("FC"),
        as_int("DM").alias("DM"),
        finite("SensorAVG").alias("SensorAVG"),
        F.col(S.LABEL).cast("string").alias(S.LABEL),
    )
    usable = F.lit(True)
    for c in S.FEATURES:
        usable = usable & F.col(c).isNotNull()
    return typed.withColumn("usable", usable)


def label_index(matrix: DataFrame) -> DataFrame:
    """Labels numbered by descending frequency, ties in alphabetical order."""
    counts = matrix.groupBy(S.LABEL).agg(F.count("*").alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(S.LABEL))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def fit_label_indexer(matrix: DataFrame) -> StringIndexerModel:
    """The label indexer, fitted on every matrix row before any split."""
    return StringIndexer(
        inputCol=S.LABEL, outputCol=INDEXED_LABEL, stringOrderType="frequencyDesc"
    ).fit(matrix.select(S.LABEL))


def feature_array(col: str = FEATURE_VECTOR) -> F.Column:
    return vector_to_array(F.col(col)).alias("features")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=S.FEATURES, outputCol=FEATURE_VECTOR, handleInvalid="error")


# -- split ----------------------------------------------------------------

_HASH_BITS = 32
_HIGH = 16


def key_hash(seed: int, keys: list[str] | None = None) -> F.Column:
    """An unsigned 32-bit hash of the seed and the row's key."""
    keys = list(S.KEYS if keys is None else keys)
    parts = [F.lit(str(seed))] + [
        F.date_format(F.col(k), "yyyy-MM-dd") if k == S.DAY else F.col(k).cast("string") for k in keys
    ]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8), 16, 10).cast("long")


def row_order(matrix: DataFrame) -> list[str]:
    """The columns that tell rows apart: the key, or every model column without it."""
    return S.KEYS if set(S.KEYS) <= set(matrix.columns) else [*S.FEATURES, S.LABEL]


def split_threshold(hashed: DataFrame, train_weight: float, hash_col: str = "_u") -> int:
    """The hash value below which a row is for training.

    Two small histograms of the hash (at most 65,536 buckets each, whatever
    the data size) locate the threshold that puts the row count closest to
    ``train_weight * n`` on the training side; with two or more rows both
    sides keep at least one row.
    """
    shift = _HASH_BITS - _HIGH
    u = F.col(hash_col)
    high = hashed.groupBy(F.shiftright(u, shift).alias("b")).count().collect()
    counts = sorted((r["b"], r["count"]) for r in high)
    n = sum(c for _, c in counts)
    if n == 0:
        return 0
    target = int(round(train_weight * n))
    if n >= 2:
        target = min(max(target, 1), n - 1)

    def valid(k: int) -> bool:
        return n < 2 or 1 <= k <= n - 1

    before = 0
    bucket = None
    for b, c in counts:
        if before + c > target:
            bucket = b
            break
        before += c
    if bucket is None:
        return (counts[-1][0] + 1) << shift
    if before == target:
        return bucket << shift
    low = (
        hashed.where(F.shiftright(u, shift) == bucket)
        .groupBy(u.bitwiseAND((1 << shift) - 1).alias("l"))
        .count()
        .collect()
    )
    best_t, best_gap = None, None
    cum = before
    for l, c in sorted((r["l"], r["count"]) for r in low):
        for t, k in (((bucket << shift) + l, cum), ((bucket << shift) + l + 1, cum + c)):
            if valid(k) and (best_gap is None or abs(k - target) < best_gap):
                best_t, best_gap = t, abs(k - target)
        cum += c
    return best_t if best_t is not None else bucket << shift


def split_train_validation(
    matrix: DataFrame, train_weight: float = S.TRAIN_WEIGHT, seed: int = S.DEFAULT_SEED
) -> DataFrame:
    """Adds ``is_train``: a reproducible row split by key hash and seed.

    Rows without the key columns, as in an export, are split by all their values.
    """
    hashed = matrix.withColumn("_u", key_hash(seed, row_order(matrix)))
    t = split_threshold(hashed, train_weight)
    return hashed.withColumn("is_train", F.col("_u") < F.lit(t)).drop("_u")


# -- training and scoring ----------------------------------------------------------

ROWS_PER_PARTITION = 500_000


def laid_out_by_key(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` in an order that depends on their keys alone (without keys, on all
    their values), so that equal rows give equal trees however they were stored."""
    order = row_order(rows)
    return rows.repartition(1 + n_rows // ROWS_PER_PARTITION, *order).sortWithinPartitions(*order)


def fit_model(train: DataFrame, indexer: StringIndexerModel, seed: int = S.DEFAULT_SEED,
              **tree_params) -> PipelineModel:
    """Fit the tree on the training rows; returns assembler, indexer, tree, decoder."""
    params = {**TREE_PARAMS, **tree_params}
    tree = DecisionTreeClassifier(
        labelCol=INDEXED_LABEL, featuresCol=FEATURE_VECTOR, seed=seed, **params
    )
    decoder = IndexToString(inputCol="prediction", outputCol=VERDICT, labels=list(indexer.labels))
    return Pipeline(stages=[assembler(), indexer, tree, decoder]).fit(train)


def model_labels(model: PipelineModel) -> list[str]:
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
        if isinstance(stage, IndexToString):
            return list(stage.getLabels())
    raise ValueError("model has no label stage")


def tree_of(model: PipelineModel) -> DecisionTreeClassificationModel:
    for stage in model.stages:
        if isinstance(stage, DecisionTreeClassificationModel):
            return stage
    raise ValueError("model has no decision tree stage")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows that carry the four features, none of them null.

    Adds features, rawPrediction, probability, prediction, verdict and
    ``p_maintenance``, the probability of the Maintenance label.  A label
    column, if present, is dropped first: scoring never needs it.
    """
    labels = model_labels(model)
    feats = rows.drop(S.LABEL) if S.LABEL in rows.columns else rows
    scored = model.transform(feats)
    if S.MAINTENANCE in labels:
        p = vector_to_array("probability")[labels.index(S.MAINTENANCE)]
    else:
        p = F.lit(0.0)
    return scored.withColumn("p_maintenance", p)


@dataclass
class TrainedModel:
    model: PipelineModel
    split: DataFrame  # matrix rows with is_train
    validation: DataFrame  # validation rows scored by the model, label kept


def train_and_validate(matrix: DataFrame, seed: int = S.DEFAULT_SEED,
                       train_weight: float = S.TRAIN_WEIGHT) -> TrainedModel:
    """Index labels on all rows, split, fit on the training side, score the rest."""
    indexer = fit_label_indexer(matrix)
    split = split_train_validation(matrix, train_weight, seed)
    model = fit_model(laid_out_by_key(split.where("is_train"), split.count()), indexer, seed)
    validation_rows = split.where(~F.col("is_train"))
    scored = predict(model, validation_rows.withColumnRenamed(S.LABEL, "_true")).withColumnRenamed(
        "_true", S.LABEL
    )
    scored = scored.withColumn(
        INDEXED_LABEL,
        F.array_position(F.array(*[F.lit(x) for x in indexer.labels]), F.col(S.LABEL)).cast("double") - 1,
    )
    return TrainedModel(model=model, split=split, validation=scored)


def preview_validation(trained: TrainedModel, n: int = 5) -> DataFrame:
    """The first ``n`` validation rows in key order with prediction, indexed
    label and features: a top-k, not a full sort."""
    order = row_order(trained.validation)
    keys = [c for c in S.KEYS if c in trained.validation.columns]
    return (
        trained.validation.orderBy(*order)
        .limit(n)
        .select(*keys, "prediction", F.col(INDEXED_LABEL).alias("indexed_label"), feature_array())
    )


# -- evaluation -------------------------------------------------------------

def confusion_counts(scored: DataFrame, labels: list[str] | None = None,
                     truth: str = S.LABEL, guess: str = VERDICT) -> DataFrame:
    """Rows per (label, verdict); every pair of ``labels`` appears, 0 when empty."""
    labels = list(S.LABELS if labels is None else labels)
    aggs = [
        F.count(F.when((F.col(truth) == a) & (F.col(guess) == b), True)).alias(f"{i}_{j}")
        for i, a in enumerate(labels)
        for j, b in enumerate(labels)
    ]
    one_row = scored.agg(*aggs)
    cells = ", ".join(
        f"'{a}', '{b}', `{i}_{j}`" for i, a in enumerate(labels) for j, b in enumerate(labels)
    )
    return one_row.selectExpr(
        f"stack({len(labels) ** 2}, {cells}) as (label, verdict, n)"
    ).select("label", "verdict", F.col("n").cast("long"))


def metrics_from_confusion(confusion: DataFrame) -> DataFrame:
    """Accuracy, weighted recall and weighted precision from (label, verdict, n).

    Each label weighs by its share of true rows; a label never predicted has
    precision 0.  Works on the confusion rows only, a handful per model.
    """
    by_label = confusion.groupBy("label").agg(
        F.sum("n").alias("n_true"),
        F.sum(F.when(F.col("label") == F.col("verdict"), F.col("n")).otherwise(0)).alias("tp"),
    )
    by_guess = confusion.groupBy(F.col("verdict").alias("label")).agg(F.sum("n").alias("n_pred"))
    per = by_label.join(by_guess, "label", "left")
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(F.lit(0.0))
    recall = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true")).otherwise(F.lit(0.0))
    total = F.sum("n_true")
    return per.agg(
        total.cast("long").alias("n_validation"),
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("n_true") * recall) / total).alias("weighted_recall"),
        (F.sum(F.col("n_true") * precision) / total).alias("weighted_precision"),
    )


class EmptyValidation(ValueError):
    """Raised when a split leaves no row to validate on."""


def validation_metrics(trained: TrainedModel) -> DataFrame:
    labels = model_labels(trained.model)
    confusion = confusion_counts(trained.validation, labels)
    metrics = metrics_from_confusion(confusion)
    n = metrics.first()["n_validation"]
    if not n:
        raise EmptyValidation("the validation side of the split is empty")
    return metrics


def model_summary(model: PipelineModel) -> DataFrame:
    tree = tree_of(model)
    labels = model_labels(model)
    spark = model_session()
    return spark.createDataFrame(
        [(tree.depth, tree.numNodes, tree.numClasses, tree.numFeatures, labels)],
        "depth int, num_nodes int, num_classes int, num_features int, labels array<string>",
    )


def model_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def majority_baseline(matrix: DataFrame) -> DataFrame:
    """Metrics of predicting the index-0 label (the most frequent) for every row."""
    index = label_index(matrix).where(F.col("label_index") == 0).select(S.LABEL).collect()
    if not index:
        raise ValueError("the matrix is empty: no majority label")
    majority = index[0][S.LABEL]
    guessed = matrix.select(S.LABEL).withColumn(VERDICT, F.lit(majority))
    metrics = metrics_from_confusion(confusion_counts(guessed, S.LABELS))
    return metrics.select(
        F.lit(majority).alias("majority_label"),
        F.col("n_validation").alias("n_rows"),
        "accuracy",
        "weighted_recall",
        "weighted_precision",
    )


def load_typed(raw: DataFrame) -> tuple[DataFrame, int]:
    """Type an exported matrix read as text; returns the usable rows and the
    number of rows dropped because a feature was not a usable number."""
    typed = cast_matrix(raw)
    n_dropped = typed.where(~F.col("usable")).count()
    if n_dropped:
        _log().warning("dropped %d matrix rows with unusable features", n_dropped)
    return typed.where("usable").drop("usable"), n_dropped


def _log():
    import logging

    return logging.getLogger("aeromaint")


def tree_nodes_path(model: PipelineModel, model_path: str) -> str:
    """Folder of the tree stage's node table inside a saved pipeline."""
    for i, stage in enumerate(model.stages):
        if isinstance(stage, DecisionTreeClassificationModel):
            return f"{model_path.rstrip('/')}/stages/{i}_{stage.uid}/data"
    raise ValueError("model has no decision tree stage")


def tree_rules(spark, model: PipelineModel, model_path: str) -> DataFrame:
    """The fitted tree as one row per node, read from the saved model's node table.

    A split node names its feature and threshold (rows with feature <=
    threshold go left); a leaf carries the verdict and the share of training
    rows of each label that reached it.
    """
    labels = model_labels(model)
    nodes = spark.read.parquet(tree_nodes_path(model, model_path))
    feature_names = F.array(*[F.lit(f) for f in S.FEATURES])
    label_names = F.array(*[F.lit(x) for x in labels])
    is_leaf = F.col("leftChild") < 0
    stats = F.col("impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    return nodes.select(
        F.col("id").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.element_at(feature_names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~is_leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        F.when(is_leaf, F.element_at(label_names, F.col("prediction").cast("int") + 1)).alias(VERDICT),
        F.col("rawCount").alias("n_train_rows"),
        F.when(total > 0, F.transform(stats, lambda x: x / total)).alias("label_shares"),
        F.col("impurity"),
        F.col("gain"),
    )


def feature_importance(model: PipelineModel) -> DataFrame:
    """The fitted tree's importance of each feature, in model order; sums to 1
    unless the tree is a single leaf."""
    tree = tree_of(model)
    weights = tree.featureImportances.toArray().tolist()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(S.FEATURES, weights))]
    return model_session().createDataFrame(rows, "position int, feature string, importance double")
