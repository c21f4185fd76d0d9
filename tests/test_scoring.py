"""Answering requests with a trained model: one answer each, verdicts only when ok."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeromaint.operators import model as MD
from aeromaint.operators import scoring as SC
from aeromaint.plans import scoring_jobs as SJ
from tests import fixtures as FX


@pytest.fixture(scope="module")
def model(spark):
    # A made-up matrix whose label follows FC, so the verdict of each request is known.
    rows = [
        (f"XY-{i % 5:03d}", dt.date(2014, 1, 1) + dt.timedelta(days=i), float(i % 4), i % 5, i % 9,
         40.0 + i % 7, "Maintenance" if i % 5 >= 3 else "NonMaintenance")
        for i in range(500)
    ]
    matrix = spark.createDataFrame(
        rows, "aircraft_id string, day date, FH double, FC bigint, DM bigint, SensorAVG double, label string")
    return MD.train_and_validate(matrix, seed=5).model


def test_every_request_gets_one_answer(spark, model):
    requests = FX.requests(spark)
    repeated = requests.unionByName(requests.withColumn("requestid", F.col("requestid") + 100))
    answers = {r["requestid"]: r for r in SJ.classify(repeated, FX.sensor_lines(spark), FX.utilization(spark), model).collect()}
    assert len(answers) == 2 * len(FX.REQUESTS)
    for rid, _, _, status in FX.REQUESTS:
        a, b = answers[rid], answers[rid + 100]
        assert a["status"] == status
        assert (a["verdict"], a["FH"], a["SensorAVG"]) == (b["verdict"], b["FH"], b["SensorAVG"])
        if status == "ok":
            assert a["verdict"] in ("Maintenance", "NonMaintenance")
        else:
            assert a["verdict"] is None and a["FH"] is None and a["FC"] is None
    # FC = 3 on 2015-03-01 for XY-AAA, which the planted rule calls Maintenance.
    assert answers[1]["verdict"] == "Maintenance"
    assert dict(SJ.classify(requests, FX.sensor_lines(spark), FX.utilization(spark), model).dtypes)["FC"] == "int"


def test_strict_classification_raises(spark, model):
    with pytest.raises(SC.RequestRefused, match="no_sensor_data"):
        SJ.classify(FX.requests(spark), FX.sensor_lines(spark), FX.utilization(spark), model, strict=True)


def test_fleet_day(spark, model):
    rows = SJ.classify_day(FX.sensor_lines(spark), FX.utilization(spark), model, dt.date(2015, 3, 1)).collect()
    assert [(r["aircraft_id"], r["FC"], r["SensorAVG"]) for r in rows] == [("XY-AAA", 3, 40.0)]
    assert SJ.latest_scorable_day(FX.sensor_lines(spark), FX.utilization(spark)) == dt.date(2015, 3, 10)


def test_utilization_of_keys_on_thousands_of_days(spark):
    rows = spark.range(6000).selectExpr(
        "concat('XY-', id % 3) as aircraftid", "date_add(date'2000-01-01', cast(id div 2 as int)) as timeid")
    keys = rows.where("aircraftid = 'XY-1'").selectExpr("aircraftid as aircraft_id", "timeid as day")
    found = SC.on_requested_keys(rows, keys)
    assert found.count() == 2000 and found.where("aircraftid != 'XY-1'").isEmpty()
