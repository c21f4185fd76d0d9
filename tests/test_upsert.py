"""The batch upsert of the stored matrix against a full rebuild."""

from pyspark.sql import functions as F

from aeromaint.operators import matrix as MX
from aeromaint.plans import upsert as UP
from tests import fixtures as FX


def _rows(df):
    return sorted(tuple(r) for r in df.select(*MX.MATRIX_COLUMNS).collect())


def test_daily_batches_rebuild_the_matrix_and_resume(spark, scratch_dir):
    lines, util, log = FX.sensor_lines(spark), FX.utilization(spark), FX.maintenance(spark)
    root = f"{scratch_dir}/store"
    days = [day.isoformat() for day in UP.day_batches(lines, util, log)]
    assert days == sorted(days)

    # A first run sees only the batches up to 2015-03-05, as if it stopped there.
    cut = F.lit("2015-03-05").cast("date")
    partial = UP.upsert_batches(
        spark, lines.where(F.to_date("landed_at") <= cut), util.where(F.col("timeid") <= cut),
        log.where(F.to_date("starttime") <= cut), root)
    early = MX.build_matrix(lines.where(F.to_date("landed_at") <= cut), util.where(F.col("timeid") <= cut),
                            log.where(F.to_date("starttime") <= cut))
    assert _rows(partial) == _rows(early)

    full = UP.upsert_batches(spark, lines, util, log, root)
    assert _rows(full) == FX.EXPECTED_MATRIX
    assert sorted(UP.merged_batches(spark, root)) == days

    again = UP.upsert_batches(spark, lines, util, log, root)
    assert _rows(again) == FX.EXPECTED_MATRIX
    assert len(UP.merged_batches(spark, root)) == len(days)


def test_catch_up_steps_give_the_same_table(spark, scratch_dir):
    lines, util, log = FX.sensor_lines(spark), FX.utilization(spark), FX.maintenance(spark)
    table = UP.upsert_batches(spark, lines, util, log, f"{scratch_dir}/store", catch_up=4)
    assert _rows(table) == FX.EXPECTED_MATRIX


def test_later_rows_for_merged_days_and_days_between_them(spark, scratch_dir):
    lines, util, log = FX.sensor_lines(spark), FX.utilization(spark), FX.maintenance(spark)
    days = sorted(r[0] for r in util.select("timeid").distinct().collect())
    root = f"{scratch_dir}/store"
    # At first one day is missing and another lacks a row.
    one_row = util.where(F.col("timeid") == days[0]).limit(1)
    first = util.where(F.col("timeid") != days[len(days) // 2]).exceptAll(one_row)
    UP.upsert_batches(spark, lines, first, log, root, catch_up=50)
    assert _rows(UP.upsert_batches(spark, lines, util, log, root, catch_up=50)) == FX.EXPECTED_MATRIX


def test_batches_that_hold_only_new_rows(spark, scratch_dir):
    lines, util, log = FX.sensor_lines(spark), FX.utilization(spark), FX.maintenance(spark)
    late = util.limit(1)
    root = f"{scratch_dir}/store"
    none = lines.where("false"), util.where("false"), log.where("false")
    UP.merge_batch(spark, "files", lines, none[1], none[2], root)
    UP.merge_batch(spark, "use/1", none[0], util.exceptAll(late), none[2], root)
    UP.merge_batch(spark, "log", none[0], none[1], log, root)
    table = UP.merge_batch(spark, "use/2", none[0], late, none[2], root)
    assert _rows(table) == FX.EXPECTED_MATRIX
    assert _rows(UP.merge_batch(spark, "use/2", none[0], late, none[2], root)) == FX.EXPECTED_MATRIX
