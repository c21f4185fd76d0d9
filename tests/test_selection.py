"""Comparing classifiers: unseen aircraft, every row once, exact areas."""

import datetime as dt

import pytest

from aeromaint.operators import selection as SL
from aeromaint.operators import trends as TR
from aeromaint.plans import selection_jobs as SJ
from aeromaint.sources import models as MS

MATRIX = "aircraft_id string, day date, FH double, FC bigint, DM bigint, SensorAVG double, label string"
HISTORY = "aircraft_id string, day date, " + ", ".join(
    f"{c} {'int' if c == 'days_since_event' else 'double'}" for c in TR.HISTORY_FEATURES)


def made_up_matrix(spark, aircraft, days=12):
    # Made-up days whose label follows FC.
    rows = [(f"XY-{a}", dt.date(2015, 1, 1) + dt.timedelta(days=d), 1.0, d % 4, 0, 40.0 + d,
             "Maintenance" if d % 4 == 3 else "NonMaintenance") for a in range(aircraft) for d in range(days)]
    return spark.createDataFrame(rows, MATRIX)


def test_groups_share_the_fleet_and_never_an_aircraft(spark):
    groups = SL.aircraft_groups(made_up_matrix(spark, 7)).collect()
    assert len(groups) == len({r["aircraft_id"] for r in groups}) == 7
    assert sorted([r["group"] for r in groups].count(g) for g in range(3)) == [2, 2, 3]


def test_area_counts_ties_half(spark):
    rows = [(1.0, 0.9), (1.0, 0.5), (1.0, 0.2), (0.0, 0.5), (0.0, 0.5), (0.0, 0.1), (0.0, 0.9)]
    wins = [(p > n) + 0.5 * (p == n) for t, p in rows if t for u, n in rows if not u]
    area = SL.area_under_curve(spark.createDataFrame(rows, "positive double, score double"))
    assert area == pytest.approx(sum(wins) / len(wins))


def test_one_candidate_is_chosen_and_saved(spark, scratch_dir):
    matrix = made_up_matrix(spark, 4)
    report = SJ.select_best(matrix, spark.createDataFrame([], HISTORY), f"{scratch_dir}/out").collect()
    assert sorted((r["model"], r["features"]) for r in report) == sorted(SL.CANDIDATES)
    assert {r["n_rows"] for r in report} == {matrix.count()}
    chosen = [r for r in report if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["auc"] == max(r["auc"] for r in report) == 1.0
    assert (chosen[0]["model"], chosen[0]["features"]) == min(
        (r["model"], r["features"]) for r in report if r["auc"] == 1.0)
    assert MS.load_model(f"{scratch_dir}/out/model").stages


def test_too_few_aircraft_or_labels_are_refused(spark, scratch_dir):
    history = spark.createDataFrame([], HISTORY)
    with pytest.raises(ValueError, match="aircraft"):
        SJ.select_best(made_up_matrix(spark, 2), history, f"{scratch_dir}/few")
    with pytest.raises(ValueError, match="labels"):
        SJ.select_best(made_up_matrix(spark, 3, days=3), history, f"{scratch_dir}/one")
