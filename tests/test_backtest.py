"""Backtesting by month: only the past trains, and every view of it adds up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeromaint.plans import backtest_jobs as BJ
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.plans import scoring_jobs as SJ

MATRIX = "aircraft_id string, day date, FH double, FC bigint, DM bigint, SensorAVG double, label string"


def made_up_matrix(spark, days):
    # Made-up days whose label follows FC.
    start = dt.date(2015, 1, 1)
    rows = [(f"XY-{i % 3}", start + dt.timedelta(days=i), 1.0, i % 5, 0, 40.0 + i % 7,
             "Maintenance" if i % 5 >= 3 else "NonMaintenance") for i in range(days)]
    return spark.createDataFrame(rows, MATRIX)


def test_each_month_learns_from_settled_days_only(spark, scratch_dir):
    matrix = made_up_matrix(spark, 90)
    run = BJ.backtest(spark, matrix, f"{scratch_dir}/all")
    rows = {r["month"]: r for r in BJ.monthly_metrics(run.predictions).collect()}
    assert [rows[m]["n_train"] for m in sorted(rows)] == [0, 24, 52]
    january, march = rows[dt.date(2015, 1, 1)], rows[dt.date(2015, 3, 1)]
    assert january["n_warned"] is None and january["accuracy"] is None
    assert (march["accuracy"], march["precision"], march["recall"]) == (1.0, 1.0, 1.0)

    flipped = F.when(F.col("day") >= "2015-02-22", F.lit("Maintenance")).otherwise(F.col("label"))
    later = BJ.backtest(spark, matrix.withColumn("label", flipped), f"{scratch_dir}/later")
    for month in run.models:
        if run.models[month]:
            assert run.models[month].stages[2].toDebugString.split("\n")[1:] == \
                later.models[month].stages[2].toDebugString.split("\n")[1:]


def test_an_empty_matrix_has_no_months(spark, scratch_dir):
    run = BJ.backtest(spark, spark.createDataFrame([], MATRIX), f"{scratch_dir}/none")
    assert BJ.monthly_metrics(run.predictions).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_warnings_and_audits_cover_the_tables(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    warnings = BJ.event_warnings(spark, folder)
    events = MJ.unscheduled_events(spark, folder)
    assert warnings.count() == events.select("maintenanceid").distinct().count()
    assert warnings.where("not (n_warned <= n_scored and n_scored <= n_days and n_days <= 8)").count() == 0
    assert warnings.where("(lead_days is null) != (n_warned = 0)").count() == 0

    audited = BJ.audit_answers(spark, folder)
    ok = SJ.request_status(spark, folder).where("status = 'ok'")
    assert audited.count() == ok.count() == audited.select("requestid").distinct().count()
    assert audited.where("outcome = 'open' and correct is not null").count() == 0


def test_an_outcome_is_open_until_the_log_covers_the_horizon(spark):
    day = dt.date(2015, 3, 1)
    answers = spark.createDataFrame(
        [(1, "XY-A", day, "Maintenance"), (2, "XY-B", day, "Maintenance"), (3, "XY-B", day, None)],
        "requestid long, aircraft string, day date, verdict string")
    events = spark.createDataFrame([(1, "XY-A", day + dt.timedelta(days=7))],
                                   "maintenanceid long, aircraft_id string, event_day date")

    def outcomes(log_end):
        rows = BJ.audit(answers, events, log_end).orderBy("requestid").collect()
        return [(r["outcome"], r["correct"]) for r in rows]

    assert outcomes(dt.date(2015, 3, 7)) == [("Maintenance", True), ("open", None), ("open", None)]
    assert outcomes(dt.date(2015, 3, 8)) == [("Maintenance", True), ("NonMaintenance", False), ("NonMaintenance", None)]
