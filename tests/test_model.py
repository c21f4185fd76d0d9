"""The maintenance tree: decoding, persistence and metrics."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from aeromaint.operators import model as MD
from aeromaint.sources import models as MS


def _matrix(spark, n=400, majority="NonMaintenance"):
    # Made-up aircraft-days whose label follows FC, so the tree can learn it.
    minority = "Maintenance" if majority == "NonMaintenance" else "NonMaintenance"
    rows = [
        (f"XY-{i % 5:03d}", dt.date(2016, 1, 1) + dt.timedelta(days=i), float(i % 4), i % 5, i % 9,
         60.0 + i % 7, minority if i % 5 == 4 else majority)
        for i in range(n)
    ]
    return spark.createDataFrame(
        rows, "aircraft_id string, day date, FH double, FC bigint, DM bigint, SensorAVG double, label string"
    )


@pytest.mark.parametrize("majority", ["NonMaintenance", "Maintenance"])
def test_verdict_decodes_through_the_model_labels(spark, majority):
    m = _matrix(spark, majority=majority)
    trained = MD.train_and_validate(m, seed=3)
    assert MD.model_labels(trained.model)[0] == majority
    scored = MD.predict(trained.model, m)
    wrong = scored.where(F.col("verdict") != F.col("label")).count()
    assert wrong == 0
    p = scored.select(F.min("p_maintenance"), F.max("p_maintenance")).first()
    assert 0.0 <= p[0] <= p[1] <= 1.0


def test_save_and_load_keep_predictions(spark, scratch_dir):
    m = _matrix(spark)
    trained = MD.train_and_validate(m, seed=3)
    path = f"{scratch_dir}/model"
    MS.save_model(trained.model, path)
    MS.save_model(trained.model, path)
    loaded = MS.load_model(path)
    a = MD.predict(trained.model, m).select("aircraft_id", "day", "verdict").collect()
    b = MD.predict(loaded, m).select("aircraft_id", "day", "verdict").collect()
    assert sorted(a) == sorted(b)


def test_missing_model_fails_clearly(spark, scratch_dir):
    with pytest.raises(MS.ModelNotFound, match="nothing-here"):
        MS.load_model(f"{scratch_dir}/nothing-here")


def test_same_seed_same_model(spark):
    m = _matrix(spark)
    a = MD.train_and_validate(m, seed=9).model
    b = MD.train_and_validate(m.repartition(3), seed=9).model
    def body(model):
        return MD.tree_of(model).toDebugString.split("\n", 1)[1]

    assert body(a) == body(b)


def test_metrics_equal_mllib_evaluator(spark):
    # A fixed, imperfect rule stands in for the tree's predictions.
    rows = [("a", "x", i % 2 == 0 and i % 3 == 0) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, c string, flag boolean").select(
        F.when(F.col("flag"), "Maintenance").otherwise("NonMaintenance").alias("label"),
        F.when(F.rand(4) > 0.3, F.when(F.col("flag"), "Maintenance").otherwise("NonMaintenance"))
        .otherwise("Maintenance").alias("verdict"),
    ).cache()
    ours = MD.metrics_from_confusion(MD.confusion_counts(df)).first()
    labels = ["NonMaintenance", "Maintenance"]
    idx = df.select(
        F.array_position(F.array(*map(F.lit, labels)), F.col("label")).cast("double").alias("y"),
        F.array_position(F.array(*map(F.lit, labels)), F.col("verdict")).cast("double").alias("p"),
    )
    for metric, col in [("accuracy", "accuracy"), ("weightedRecall", "weighted_recall"),
                        ("weightedPrecision", "weighted_precision")]:
        ev = MulticlassClassificationEvaluator(labelCol="y", predictionCol="p", metricName=metric)
        assert ours[col] == pytest.approx(ev.evaluate(idx))


def test_golden_metrics(spark):
    rows = [("NonMaintenance", "NonMaintenance")] * 5 + [("NonMaintenance", "Maintenance")] + \
           [("Maintenance", "NonMaintenance")] * 2 + [("Maintenance", "Maintenance")] * 2
    m = MD.metrics_from_confusion(MD.confusion_counts(spark.createDataFrame(rows, "label string, verdict string"))).first()
    assert (m["accuracy"], m["weighted_recall"]) == (pytest.approx(0.7), pytest.approx(0.7))
    assert m["weighted_precision"] == pytest.approx(0.695238, abs=1e-6)
    rows = [("NonMaintenance", "NonMaintenance")] * 6 + [("Maintenance", "NonMaintenance")] * 4
    m = MD.metrics_from_confusion(MD.confusion_counts(spark.createDataFrame(rows, "label string, verdict string"))).first()
    assert m["weighted_precision"] == pytest.approx(0.36)


def test_empty_validation_is_an_error(spark):
    one = _matrix(spark, n=1)
    with pytest.raises(Exception):
        MD.validation_metrics(MD.train_and_validate(one, seed=1))


def test_equal_rows_give_an_equal_tree_however_they_are_stored(spark, scratch_dir):
    # Enough made-up rows for the tree to look for its thresholds in a sample.
    rows = spark.range(40_000).select(
        F.format_string("XY-%03d", F.col("id") % 200).alias("aircraft_id"),
        F.date_add(F.lit("2015-01-01").cast("date"), (F.col("id") / 200).cast("int")).alias("day"),
        (F.pmod(F.xxhash64("id"), F.lit(997)) / 100.0).alias("FH"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(9)).alias("FC"),
        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(90)).alias("DM"), (F.rand(5) * 50).alias("SensorAVG"),
        F.when(F.rand(6) < 0.3, "Maintenance").otherwise("NonMaintenance").alias("label"))
    rows.write.parquet(f"{scratch_dir}/one")
    one = spark.read.parquet(f"{scratch_dir}/one")
    one.repartition(5, "DM").sortWithinPartitions("SensorAVG").write.parquet(f"{scratch_dir}/two")
    two = spark.read.parquet(f"{scratch_dir}/two")
    for columns in (one.columns, one.columns[2:]):
        trees = [MD.tree_of(MD.train_and_validate(m.select(columns)).model).toDebugString.split("\n")[1:] for m in (one, two)]
        assert trees[0] == trees[1] and len(trees[0]) > 20
