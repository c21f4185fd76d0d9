"""Plan shape: no Python in the batch plans, no cartesian products, pushdown."""

import pytest

from aeromaint.operators import scoring as SC
from aeromaint.operators import sensors as SN
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.plans import scoring_jobs as SJ
from aeromaint.sources import tables as T

BATCH_JOBS = ["flight_summary", "matrix_plan", "days_to_next_event", "sensor_file_catalog",
              "coverage_gaps", "aircraft_activity", "label_horizon"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(MJ, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_flight_aggregation_is_hash_based(spark, data_root):
    df = SN.flight_summary(T.sensor_lines(spark, f"{data_root}/sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize("operator", [SN.sensor_readings, SN.flight_summary, SN.quarantine_sensor_lines])
def test_sensor_lines_are_moved_once(spark, data_root, operator):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many files
    try:
        plan = _plan(operator(T.sensor_lines(spark, f"{data_root}/sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1


def test_target_filter_reaches_the_scan(spark, data_root):
    df = MJ.unscheduled_events(spark, f"{data_root}/sf0.001")
    plan = _formatted(df)
    assert "EqualTo(subsystem,3453)" in plan
    assert "In(kind, [AircraftOnGround,Delay,Safety])" in plan


def test_kpi_scan_reads_only_used_columns(spark, data_root):
    df = MJ.daily_kpis(spark, f"{data_root}/sf0.001")
    schema = _formatted(df).split("ReadSchema:")[1].split("\n")[0]
    assert "flighthours" in schema and "delays" not in schema and "cancellations" not in schema


def test_request_jobs_read_only_requested_files(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = T.sensor_lines(spark, folder)
    keys = SC.requested_keys(T.scoring_requests(spark, folder))
    pruned = SC.lines_for_keys(lines, keys).select("file_name").distinct().count()
    total = lines.select("file_name").distinct().count()
    assert pruned < total
    flights = SJ.sensor_readings_for_requests(spark, folder)
    assert flights.count() <= pruned


def test_shuffle_width_follows_input_size():
    from aeromaint.sources import session as SS

    assert SS.shuffle_partitions_for(10 * SS.MiB) == 200
    assert SS.shuffle_partitions_for(100 * 1024**4) == 409600


def test_tables_stored_by_key_join_without_a_shuffle(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matrix = MJ.matrix_from_key_tables(spark, f"{data_root}/sf0.001", buckets=4)
        plan = matrix._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan


def test_file_catalog_moves_lines_once_and_holds_no_table_of_them(spark, data_root):
    plan = _plan(SN.sensor_file_catalog(T.sensor_lines(spark, f"{data_root}/sf0.001")))
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan
