"""Laws of the model jobs over a source folder."""

import pytest
from pyspark.sql import functions as F

from aeromaint.operators import model as MD
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.plans import model_jobs as MO


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_report_laws(spark, folder):
    rep = MO.train_and_validate(spark, folder).first()
    assert rep["n_train"] + rep["n_validation"] == rep["n_rows"] == MJ.matrix_plan(spark, folder).count()
    assert rep["weighted_recall"] == pytest.approx(rep["accuracy"])
    for k in ("accuracy", "weighted_recall", "weighted_precision"):
        assert 0.0 <= rep[k] <= 1.0
    assert rep["tree_depth"] <= 5 and rep["num_nodes"] % 2 == 1


def test_confusion_and_metrics_agree(spark, folder):
    conf = MO.confusion_matrix(spark, folder).collect()
    assert len(conf) == 4
    metrics = MO.validation_metrics(spark, folder).first()
    assert sum(r["n"] for r in conf) == metrics["n_validation"]
    again = MD.metrics_from_confusion(spark.createDataFrame(conf)).first()
    for k in ("accuracy", "weighted_recall", "weighted_precision"):
        assert again[k] == pytest.approx(metrics[k])


def test_summary_and_rules_describe_the_same_tree(spark, folder):
    summary = MO.model_summary(spark, folder).first()
    rules = MO.tree_rules(spark, folder).collect()
    assert summary["num_nodes"] == len(rules)
    assert summary["num_features"] == 4
    assert summary["labels"] == [r["label"] for r in MO.label_index(spark, folder).orderBy("label_index").collect()]
    ids = {r["node_id"] for r in rules}
    for r in rules:
        if r["is_leaf"]:
            assert r["verdict"] in ("Maintenance", "NonMaintenance")
        else:
            assert r["left_child"] in ids and r["right_child"] in ids and r["feature"] is not None
    importance = MO.model_feature_importance(spark, folder).collect()
    assert [r["feature"] for r in importance] == ["FH", "FC", "DM", "SensorAVG"]


def test_scoring_and_reload(spark, folder):
    n = MJ.matrix_plan(spark, folder).count()
    scored = MO.score_matrix_days(spark, folder)
    assert scored.count() == n
    assert scored.where(~F.col("verdict").isin("Maintenance", "NonMaintenance")).count() == 0
    assert scored.where((F.col("p_maintenance") < 0) | (F.col("p_maintenance") > 1)).count() == 0
    reloaded = MO.save_and_reload_model(spark, folder)
    assert reloaded.count() == n and reloaded.where(~F.col("same")).count() == 0


def test_preview_is_part_of_the_validation_side(spark, folder):
    split = {(r[0], r[1]): r[2] for r in MO.split_train_validation(spark, folder).collect()}
    preview = MO.preview_predictions(spark, folder).collect()
    assert len(preview) == 5
    assert all(split[(r["aircraft_id"], r["day"])] is False for r in preview)


def _copy_tables(spark, source, target, rows_of_utilization=None):
    for name in ("sensor_lines", "aircraftutilization", "maintenanceevents"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "aircraftutilization" and rows_of_utilization:
            table = table.where(rows_of_utilization)
        table.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_training_follows_changed_tables_and_earlier_results_stay(spark, data_root, scratch_dir):
    source = f"{data_root}/sf0.001"
    _copy_tables(spark, source, scratch_dir, "month(timeid) < 7")
    exported = MO.export_matrix_csv(spark, scratch_dir)
    before = MO.train_and_validate(spark, scratch_dir).first()["n_rows"]
    _copy_tables(spark, source, scratch_dir)
    MO.load_matrix_typed(spark, scratch_dir)
    after = MO.train_and_validate(spark, scratch_dir).first()["n_rows"]
    assert exported.count() == before < after


def test_training_from_an_export_with_repeated_rows(spark, scratch_dir):
    rows = [(float(i % 9), i % 5, i % 3, i / 7, "Maintenance" if i % 9 > 5 else "NonMaintenance") for i in range(1200)]
    rows = rows + rows[:100] + [(float("nan"), 1, 1, 1.0, "Maintenance")]
    frame = spark.createDataFrame(rows, "FH double, FC int, DM int, SensorAVG double, label string")
    frame.write.csv(f"{scratch_dir}/export", header=True)
    report = MO.train_on_export(spark, f"{scratch_dir}/export", f"{scratch_dir}/model").first()
    assert (report["n_rows"], report["n_dropped"]) == (1300, 1)
    assert report["n_train"] + report["n_validation"] == 1300
    assert abs(report["n_train"] / 1300 - 0.7) < 0.05
    assert report["accuracy"] > 0.95
