"""Choosing a classifier by how well it ranks the days of aircraft it has not seen.

Every candidate, a kind of classifier with a set of features, is trained three
times, each time on two thirds of the aircraft, and scores the days of the
others.  Its figure is the area under the ROC curve over all days together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import model as MD
from aeromaint.operators import trends as TR

CLASSIFIERS = {
    "boosted_trees": (GBTClassifier, dict(maxDepth=3, maxIter=20)),
    "decision_tree": (DecisionTreeClassifier, MD.TREE_PARAMS),
    "random_forest": (RandomForestClassifier, dict(maxDepth=6, numTrees=40)),
}
FEATURE_SETS = {"day": S.FEATURES, "history": [*S.FEATURES, *TR.HISTORY_FEATURES]}
CANDIDATES = [(model, features) for model in CLASSIFIERS for features in FEATURE_SETS]
GROUPS = 3
# Candidates trained at the same time.
PARALLELISM = 4
# An aircraft without an earlier event counts as one whose last lies a century back.
NO_EVENT_DAYS = 36_525


def side_by_side(spark: SparkSession, work: Callable, items: list) -> list:
    """``work`` of every item, a few at a time, in order.

    Each call gets its own copy of the thread's Spark properties: shared ones
    would mix up the queries that run at the same time.
    """
    calls = [partial(inheritable_thread_target(spark)(work), item) for item in items]
    with ThreadPool(PARALLELISM) as pool:
        return pool.map(lambda call: call(), calls)


def aircraft_groups(rows: DataFrame, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Every aircraft with its group, 0 to 2: equal shares of the fleet in the order of a seeded hash."""
    order = Window.orderBy(MD.key_hash(seed, [S.AIRCRAFT]), S.AIRCRAFT)
    return rows.select(S.AIRCRAFT).distinct().select(
        S.AIRCRAFT, ((F.row_number().over(order) - 1) % GROUPS).alias("group"))


def with_history(matrix: DataFrame, history: DataFrame) -> DataFrame:
    """The matrix with all features; no row is lost for want of a past."""
    return matrix.join(history, S.KEYS, "left").fillna(NO_EVENT_DAYS, ["days_since_event"]).fillna(
        0.0, [c for c in TR.HISTORY_FEATURES if c != "days_since_event"])


def fit_candidate(rows: DataFrame, indexer: StringIndexerModel, model: str, features: str,
                  seed: int = S.DEFAULT_SEED) -> PipelineModel:
    kind, params = CLASSIFIERS[model]
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURE_SETS[features], outputCol=MD.FEATURE_VECTOR),
        indexer,
        kind(labelCol=MD.INDEXED_LABEL, featuresCol=MD.FEATURE_VECTOR, seed=seed, **params),
        IndexToString(inputCol="prediction", outputCol=MD.VERDICT, labels=list(indexer.labels)),
    ]).fit(rows)


def scores_on_unseen(rows: DataFrame, indexer: StringIndexerModel, model: str, features: str,
                     seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Every row of ``rows`` once, scored by a model that saw none of its aircraft."""
    truth = rows.withColumn("positive", (F.col(S.LABEL) == S.MAINTENANCE).cast("double"))
    parts = []
    for group in range(GROUPS):
        fitted = fit_candidate(rows.where(F.col("group") != group), indexer, model, features, seed)
        parts.append(MD.predict(fitted, truth.where(F.col("group") == group)).select(
            *S.KEYS, "positive", F.col("p_maintenance").alias("score")))
    return reduce(DataFrame.unionByName, parts)


def area_under_curve(scores: DataFrame) -> float:
    """The chance that a Maintenance row scores higher than another, ties counting half."""
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="positive", numBins=0).evaluate(scores)


def subsystem_area(rows: DataFrame, seed: int = S.DEFAULT_SEED) -> tuple[int, float | None]:
    """Rows labelled Maintenance, and how well a tree with history ranks the days of unseen aircraft.

    As for a candidate of ``compare_candidates``, but a group whose other aircraft
    show one label only gets the same score on all its rows.  None if all rows
    have the same label.
    """
    counts = {(r["group"], r[S.LABEL]): r["count"] for r in rows.groupBy("group", S.LABEL).count().collect()}
    n_maintenance = sum(n for (_, label), n in counts.items() if label == S.MAINTENANCE)
    if n_maintenance in (0, sum(counts.values())):
        return n_maintenance, None
    indexer = MD.fit_label_indexer(rows)
    parts = []
    for group in range(GROUPS):
        own = rows.where(F.col("group") == group).withColumn("positive", (F.col(S.LABEL) == S.MAINTENANCE).cast("double"))
        known = {label for (other, label) in counts if other != group}
        if len(known) > 1:
            fitted = fit_candidate(rows.where(F.col("group") != group), indexer, "decision_tree", "history", seed)
            scored = MD.predict(fitted, own).withColumnRenamed("p_maintenance", "score")
        else:
            scored = own.withColumn("score", F.lit(float(known == {S.MAINTENANCE})))
        parts.append(scored.select("positive", "score"))
    return n_maintenance, area_under_curve(reduce(DataFrame.unionByName, parts))


def compare_candidates(rows: DataFrame, seed: int = S.DEFAULT_SEED) -> list[tuple[str, str, int, float, bool]]:
    """(model, features, rows scored, area, chosen) per candidate.

    ``rows`` have all features, the label and a group, and are read many times:
    pass a stored table.  Fewer than three aircraft or a single label is an error.
    """
    if rows.select("group").distinct().count() < GROUPS:
        raise ValueError(f"comparing models needs at least {GROUPS} aircraft")
    indexer = MD.fit_label_indexer(rows)
    if len(indexer.labels) < 2:
        raise ValueError("comparing models needs days of both labels")

    def judge(candidate: tuple[str, str]) -> tuple[str, str, int, float]:
        scores = scores_on_unseen(rows, indexer, *candidate, seed)
        return *candidate, scores.count(), area_under_curve(scores)

    judged = side_by_side(rows.sparkSession, judge, CANDIDATES)
    best = min(judged, key=lambda one: (-one[3], one[0], one[1]))
    return [(*one, one is best) for one in judged]
