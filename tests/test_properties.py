"""Laws the jobs must keep whatever the data: order, copies, horizons, splits."""

import datetime as dt

from pyspark.sql import functions as F

from aeromaint.operators import labels as L
from aeromaint.operators import maintenance as M
from aeromaint.operators import matrix as MX
from aeromaint.operators import model as MD
from aeromaint.sources import tables as T


def _sorted(df):
    """Rows in order; doubles rounded, since sums in another order differ in the last bits."""
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_label_equals_largest_fanout_flag(spark, data_root):
    folder = f"{data_root}/odd"
    lines, util, log = T.sensor_lines(spark, folder), T.utilization(spark, folder), T.maintenance_log(spark, folder)
    keys = MX.features(lines, util).select("aircraft_id", "day")
    events = M.unscheduled_events(log)
    by_fanout = L.any_event_in_horizon(L.maintenance_fanout(keys, events))
    by_horizon = L.label_horizon(keys, events).select("aircraft_id", "day", "label")
    assert _sorted(by_fanout) == _sorted(by_horizon)


def test_longer_horizon_never_loses_a_positive(spark, data_root):
    folder = f"{data_root}/odd"
    keys = MX.features(T.sensor_lines(spark, folder), T.utilization(spark, folder)).select("aircraft_id", "day")
    events = M.unscheduled_events(T.maintenance_log(spark, folder))
    rows = L.horizon_sensitivity(L.days_to_next_event(keys, events)).orderBy("horizon_days").collect()
    counts = [r["n_maintenance"] for r in rows]
    assert counts == sorted(counts) and len(counts) == 15
    at7 = L.label_horizon(keys, events, 7).where("label = 'Maintenance'").count()
    assert counts[7] == at7


def test_matrix_ignores_order_partitioning_and_copies(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines, util, log = T.sensor_lines(spark, folder), T.utilization(spark, folder), T.maintenance_log(spark, folder)
    base = _sorted(MX.build_matrix(lines, util, log))
    shuffled = MX.build_matrix(
        lines.unionByName(lines.sample(0.3, seed=3)).repartition(5, "line"),
        util.repartition(3),
        log.unionByName(log).orderBy(F.rand(1)),
    )
    assert _sorted(shuffled) == base


def test_adding_events_never_removes_a_positive(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines, util, log = T.sensor_lines(spark, folder), T.utilization(spark, folder), T.maintenance_log(spark, folder)
    before = {(r[0], r[1]) for r in MX.build_matrix(lines, util, log).where("label = 'Maintenance'").collect()}
    extra = log.limit(20).withColumn("maintenanceid", F.col("maintenanceid") + 10**9).withColumn(
        "subsystem", F.lit("3453")).withColumn("kind", F.lit("Safety"))
    after = {(r[0], r[1]) for r in MX.build_matrix(lines, util, log.unionByName(extra))
             .where("label = 'Maintenance'").collect()}
    assert before <= after


def test_split_is_disjoint_complete_and_stable(spark, data_root):
    folder = f"{data_root}/sf0.01"
    matrix = MX.build_matrix(T.sensor_lines(spark, folder), T.utilization(spark, folder),
                             T.maintenance_log(spark, folder)).cache()
    a = MD.split_train_validation(matrix, 0.7, 11).select("aircraft_id", "day", "is_train")
    b = MD.split_train_validation(matrix.repartition(7).orderBy(F.rand(5)), 0.7, 11).select(
        "aircraft_id", "day", "is_train")
    ra, rb = _sorted(a), _sorted(b)
    assert ra == rb
    n = len(ra)
    share = sum(1 for r in ra if r[2]) / n
    if n >= 1000:
        assert abs(share - 0.7) <= 0.02
    other = _sorted(MD.split_train_validation(matrix, 0.7, 12).select("aircraft_id", "day", "is_train"))
    assert other != ra


def test_split_of_tiny_inputs_keeps_both_sides(spark):
    for n in (2, 3, 5, 9):
        rows = [("XY-AAA", dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(n)]
        df = spark.createDataFrame(rows, "aircraft_id string, day date")
        sides = {r["is_train"] for r in MD.split_train_validation(df, 0.7, 42).collect()}
        assert sides == {True, False}, n


def test_split_share_is_close_for_large_inputs(spark):
    df = spark.range(20000).select(
        F.format_string("XY-%03d", F.col("id") % 97).alias("aircraft_id"),
        F.date_add(F.lit(dt.date(2000, 1, 1)), (F.col("id") / 97).cast("int")).alias("day"),
    ).distinct()
    n = df.count()
    n_train = MD.split_train_validation(df, 0.7, 42).where("is_train").count()
    assert abs(n_train - round(0.7 * n)) <= 1
