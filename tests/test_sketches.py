"""Approximate quantiles against exact ranks worked out by brute force."""

import bisect
from collections import defaultdict

import pytest

from aeromaint.operators import matrix as MX
from aeromaint.operators import sensors as SN
from aeromaint.plans import matrix_jobs as MJ
from aeromaint.plans import model_jobs as MO
from aeromaint.sources import tables as T


def _rank_ok(values: list[float], v: float, p: float) -> bool:
    """Some rank r (1 = smallest) of ``v`` among ``values`` is within the allowed error."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target, slack = p * n, 0.01 * n + 1
    return any(abs(r - target) <= slack for r in (lo, hi, min(max(round(target), lo), hi)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sensor_quantiles_by_aircraft(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    readings = SN.sensor_readings(T.sensor_lines(spark, folder))
    exact = defaultdict(list)
    for r in readings.where("value IS NOT NULL").select("aircraft_id", "value").collect():
        exact[r[0]].append(r[1])
    got = MJ.approx_sensor_quantiles_by_aircraft(spark, folder).collect()
    assert {r["aircraft_id"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["aircraft_id"]]
        assert r["n_values"] == len(vals)
        assert r["p50"] <= r["p95"] <= r["p99"]
        for p, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], p), (r["aircraft_id"], col)


def test_daily_sensor_median(spark, data_root):
    folder = f"{data_root}/odd"
    lines = T.sensor_lines(spark, folder)
    days = {(r[0], r[1]): r[2] for r in SN.daily_sensor_avg(SN.flight_summary(lines)).collect()}
    flights = {r["file_name"]: (r["aircraft_id"], r["first_day"])
               for r in SN.dated_flights(SN.flight_summary(lines)).collect()}
    exact = defaultdict(list)
    for r in SN.sensor_readings(lines).where("value IS NOT NULL").select("file_name", "value").collect():
        if r[0] in flights:
            exact[flights[r[0]]].append(r[1])
    got = MJ.approx_daily_sensor_median(spark, folder).collect()
    assert {(r[0], r[1]) for r in got} == set(days)
    for r in got:
        vals = exact[(r[0], r[1])]
        assert r["n_values"] == len(vals)
        assert _rank_ok(vals, r["median_value"], 0.5)


def test_feature_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.001"
    matrix = MJ.matrix_plan(spark, folder).collect()
    got = MJ.approx_feature_quantiles(spark, folder).collect()
    assert len(got) == 4 * len(MX.FEATURE_QUANTILES)
    by_feature = defaultdict(list)
    for r in got:
        vals = [float(m[r["feature"]]) for m in matrix if m[r["feature"]] is not None]
        assert r["n"] == len(vals)
        assert r["value"] in vals
        assert _rank_ok(vals, r["value"], r["p"])
        by_feature[r["feature"]].append((r["p"], r["value"]))
    for pairs in by_feature.values():
        ordered = [v for _, v in sorted(pairs)]
        assert ordered == sorted(ordered)


def test_assembled_features_follow_model_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    matrix = {(r[0], r[1]): r for r in MJ.matrix_plan(spark, folder).collect()}
    rows = MO.assemble_features(spark, folder).collect()
    assert len(rows) == len(matrix)
    index = {r["label"]: r["label_index"] for r in MO.label_index(spark, folder).collect()}
    for r in rows:
        m = matrix[(r["aircraft_id"], r["day"])]
        assert r["features"] == [float(m["FH"]), float(m["FC"]), float(m["DM"]), float(m["SensorAVG"])]
        assert r["label_index"] == index[r["label"]]
