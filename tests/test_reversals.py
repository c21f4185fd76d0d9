"""Reversals take back one load each and leave the daily sums as they were."""

import pytest

from aeromaint.operators import reversals as RV
from aeromaint.operators import utilization as U
from aeromaint.sources import tables as T
from tests import fixtures as FX
from tests.compare import assert_frames_close

LOADS = [  # made-up loads: one delivered three times and reversed twice, one reversed too often, one never
    *[("XY-AAA", "2015-03-01", "2.5", "1", "10")] * 3, *[("XY-AAA", "2015-03-01", "-2.5", "-1", "-10")] * 2,
    ("XY-AAA", "2015-03-02", "1", "0", "0"), *[("XY-AAA", "2015-03-02", "-1", "0", "0")] * 2,
    ("XY-BBB", "2015-03-02", "0", "0", "0"), ("XY-BBB", "2015-03-02", "-1", "1", "0"),
]


def test_pairs_are_counted_and_removed(spark):
    util = FX.utilization(spark, LOADS)
    counts = {(r[0], str(r[1]), float(r[2])): tuple(r)[5:] for r in RV.reversal_counts(util).collect()}
    assert counts == {
        ("XY-AAA", "2015-03-01", 2.5): (3, 2, 2, 1, 0), ("XY-AAA", "2015-03-02", 1.0): (1, 2, 1, 0, 1),
        ("XY-BBB", "2015-03-02", 0.0): (1, 0, 0, 1, 0), ("XY-BBB", "2015-03-02", -1.0): (1, 0, 0, 1, 0)}
    left = sorted((r[0], str(r[1]), float(r[2])) for r in RV.without_cancelled(util).collect())
    assert left == [("XY-AAA", "2015-03-01", 2.5), ("XY-AAA", "2015-03-02", -1.0),
                    ("XY-BBB", "2015-03-02", -1.0), ("XY-BBB", "2015-03-02", 0.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_sums_stay_the_same(spark, data_root, scale):
    util = T.utilization(spark, f"{data_root}/{scale}")
    standing = RV.without_cancelled(util)
    cancelled = RV.reversal_counts(util).selectExpr("2 * sum(n_cancelled)").first()[0]
    assert cancelled > 0 and standing.count() == util.count() - cancelled
    assert standing.schema == util.schema
    sums = ["FH", "FC", "DM"]
    keys = util.select("aircraftid", "timeid").distinct().toDF("aircraft_id", "day")

    def daily(rows):
        return keys.join(U.daily_kpis(rows), ["aircraft_id", "day"], "left").select("aircraft_id", "day", *sums).fillna(0, sums)

    assert_frames_close(daily(standing), daily(util))
