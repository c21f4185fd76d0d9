"""Replayed answers, utilization fetched by key, and subsystems compared."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeromaint.operators import scoring as SC
from aeromaint.operators import utilization as U
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.plans import replay_jobs as RP
from aeromaint.plans import scoring_jobs as SJ
from aeromaint.plans import selection_jobs as SE
from aeromaint.sources import tables as T
from tests import fixtures as FX
from tests.compare import assert_frames_close


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replayed_answers_agree_with_todays(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    replayed = RP.replay_requests(spark, folder).persist()
    assert replayed.where("n_late = 0 and (changed or not (sensor_then <=> sensor_now))").count() == 0
    assert replayed.where("status_now != 'ok' and (sensor_now is not null or verdict_now is not null)").count() == 0
    today = replayed.select("requestid", "day", F.col("status_now").alias("status"), F.col("sensor_now").alias("SensorAVG"))
    assert_frames_close(today, SJ.classify_requests(spark, folder).select("requestid", "day", "status", "SensorAVG"))


def test_files_that_landed_later_are_left_out(spark, scratch_dir):
    lines = FX.sensor_lines(spark)
    late = F.col("file_name").startswith("010315-BBB")
    lines = lines.withColumn("landed_at", F.when(late, F.lit(dt.datetime(2015, 3, 20))).otherwise(F.lit(dt.datetime(2015, 3, 5))).cast("timestamp_ntz"))
    got = {r["requestid"]: r for r in RP.replay(FX.requests(spark), lines, FX.utilization(spark), {}, f"{scratch_dir}/r").collect()}
    assert (got[1]["n_late"], got[1]["sensor_then"], got[1]["sensor_now"], got[1]["changed"]) == (1, 20.0, 40.0, False)
    only = lines.where(late | ~F.col("file_name").startswith("010315"))
    got = {r["requestid"]: r for r in RP.replay(FX.requests(spark), only, FX.utilization(spark), {}, f"{scratch_dir}/s").collect()}
    assert (got[1]["status_then"], got[1]["status_now"], got[1]["changed"]) == ("no_sensor_data", "ok", True)
    assert len(got) == len(FX.REQUESTS)


def test_only_requested_utilization_is_fetched(spark, data_root):
    folder = f"{data_root}/sf0.001"
    util, keys = T.utilization(spark, folder), SC.requested_keys(T.scoring_requests(spark, folder))
    want = U.rows_of_keys(util, keys)
    some = SC.on_requested_keys(util, keys)
    assert_frames_close(some, want)
    assert_frames_close(SC.on_requested_keys(util, keys, most_written=3), want)
    one = SC.on_requested_keys(util, keys.limit(1))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(aircraftid" in one and "EqualTo(timeid" in one
    assert SC.on_requested_keys(util, keys.limit(0)).count() == 0


def test_subsystems_share_the_target_of_the_matrix(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r["subsystem"]: r for r in SE.predictable_subsystems(spark, folder).collect()}
    positive = MJ.class_counts(spark, folder).where("label = 'Maintenance'").first()["n"]
    assert got["3453"]["n_maintenance"] == positive
    assert all(r["auc"] is None or 0 <= r["auc"] <= 1 for r in got.values())
    assert all((r["auc"] is None) == (r["n_maintenance"] == 0) for r in got.values())
