"""Survival, calibration, inspection plans and explained answers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeromaint.operators import calibration as C
from aeromaint.operators import explanations as EX
from aeromaint.operators import model as MD
from aeromaint.operators import survival as SV
from aeromaint.plans import backtest_jobs as BJ
from aeromaint.plans import model_jobs as MO
from aeromaint.plans import risk_jobs as RJ
from aeromaint.plans import scoring_jobs as SJ
from tests.test_backtest import made_up_matrix

DAY = dt.date(2015, 3, 1)


def test_survival_equals_a_life_table_worked_by_hand(spark):
    # Days to the next event; None is followed until the log ends on 2015-03-11.
    rows = [(0, 2), (0, 2), (1, 5), (4, None), (8, None), (10, None), (12, None)]
    frame = spark.createDataFrame([("XY-A", DAY + dt.timedelta(days=d), t) for d, t in rows],
                                  "aircraft_id string, day date, days_to_next int")
    got = SV.event_free_survival(frame, dt.date(2015, 3, 11)).orderBy("t").collect()
    # Followed for 2, 2, 5, 6, 2 and 0 days; the last one starts after the log's end.
    assert [tuple(r)[:3] for r in got] == [(2, 5, 2), (5, 2, 1)]
    assert [r["survival"] for r in got] == pytest.approx([3 / 5, 3 / 5 * 1 / 2])
    assert SV.event_free_survival(frame.where("days_to_next is null"), dt.date(2015, 3, 11)).count() == 0
    assert SV.event_free_survival(frame.limit(0), None).count() == 0


def least_squares(points):
    """Pool neighbours that fall until nothing falls: [score, value] of a non-decreasing fit."""
    blocks = [[y, w, [x]] for x, y, w in points]
    i = 0
    while i + 1 < len(blocks):
        (a, wa, xa), (b, wb, xb) = blocks[i], blocks[i + 1]
        if a > b:
            blocks[i:i + 2] = [[(a * wa + b * wb) / (wa + wb), wa + wb, xa + xb]]
            i = max(i - 1, 0)
        else:
            i += 1
    return [(x, y) for y, _, xs in blocks for x in xs]


def test_calibration_equals_a_plain_monotone_fit(spark):
    rng = np.random.default_rng(4)
    rows = [(f"XY-{i}", DAY + dt.timedelta(days=int(rng.integers(0, 60))), float(rng.choice([0.0, 0.2, 0.3, 0.55, 0.9])))
            for i in range(400)]
    rows = [(a, d, d.replace(day=1), "Maintenance" if rng.random() < 0.5 * p + 0.1 else "NonMaintenance", p) for a, d, p in rows]
    scored = spark.createDataFrame(rows, "aircraft_id string, day date, month date, label string, p_tree double")
    months = [DAY, dt.date(2015, 4, 1)]
    got = C.calibrate(scored, C.outcomes_by_score(scored), months)
    assert got.where(F.col("month") == DAY).where("p_calibrated is not null").count() == 0
    past = [(p, label == "Maintenance") for _, d, _, label, p in rows if d + dt.timedelta(days=7) < months[1]]
    points = [(s, np.mean([y for p, y in past if p == s]), sum(p == s for p, _ in past)) for s in sorted({p for p, _ in past})]
    xs, ys = zip(*least_squares(points))
    april = got.where(F.col("month") == months[1]).collect()
    assert len(april) == sum(m == months[1] for _, _, m, _, _ in rows)
    for r in april:
        assert r["p_calibrated"] == pytest.approx(np.interp(r["p_tree"], xs, ys))
    # The scores promise twice what comes true, and the curve learns it.
    errors = C.squared_errors(got).collect()
    assert [r["month"] for r in errors] == [months[1]]
    assert errors[0]["error_calibrated"] < errors[0]["error_tree"]


def test_calibration_covers_every_scored_day_and_reports_errors(spark, scratch_dir):
    run = BJ.backtest(spark, made_up_matrix(spark, 150), f"{scratch_dir}/b")
    days = RJ.calibrate(spark, run, f"{scratch_dir}/c")
    assert days.count() == run.predictions.where("p_maintenance is not null").count()
    assert days.where("p_tree not between 0 and 1 or p_calibrated not between 0 and 1").count() == 0
    reported = spark.read.parquet(f"{scratch_dir}/c/errors").agg(F.sum("n_days")).first()[0]
    assert reported == days.where("p_calibrated is not null").count() > 0


def test_inspections_equal_counting_each_plan(spark):
    rng = np.random.default_rng(8)
    rows = [(f"XY-{a}", DAY + dt.timedelta(days=d), float(rng.choice([0.1, 0.5, 0.9])))
            for a in range(5) for d in range(20) if rng.random() < 0.7]
    events = [(i, f"XY-{rng.integers(0, 6)}", DAY + dt.timedelta(days=int(rng.integers(-3, 35)))) for i in range(25)]
    ranked = C.ranked_days(spark.createDataFrame(rows, "aircraft_id string, day date, p_tree double"))
    log = spark.createDataFrame(events + events[:3], "maintenanceid long, aircraft_id string, event_day date")
    got = [tuple(r)[:4] for r in C.inspections(ranked, log).orderBy("k").collect()]
    rank = {(a, d): 1 + sum((-q, b) < (-p, a) for b, e, q in rows if e == d) for a, d, p in rows}
    want = []
    for k in range(1, max(rank.values()) + 1):
        def met(most):
            return sum(any(rank.get((a, day - dt.timedelta(days=n)), 99) <= most for n in range(8)) for _, a, day in events)
        want.append((k, sum(r <= k for r in rank.values()), met(98), met(k)))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reasons_lead_to_the_models_answers(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    run = MO.training_run(spark, folder)
    tree = EX.leaves(MD.tree_rules(spark, run.model, run.model_path), MD.model_labels(run.model))
    rows = run.matrix.drop("label")
    model = MD.predict(run.model, rows).select("aircraft_id", "day", F.col("verdict").alias("v"), F.col("p_maintenance").alias("p"))
    both = EX.explain(rows, tree).join(model, ["aircraft_id", "day"])
    assert both.count() == rows.count()
    assert both.where("verdict != v or abs(p_maintenance - p) > 1e-12 or verdict is null").count() == 0
    held = " and ".join(f"coalesce({f} > {n}_above, true) and coalesce({f} <= {n}_upto, true)" for f, n in EX.BOUND_NAMES.items())
    assert both.where(f"not ({held})").count() == 0

    explained = SJ.explain_answers(spark, folder)
    answers = SJ.classify_requests(spark, folder).where("status = 'ok'")
    assert explained.count() == answers.count()
    assert explained.join(answers.select("requestid", F.col("verdict").alias("v")), "requestid").where("verdict != v").count() == 0


def test_a_tree_without_splits_gives_no_conditions(spark):
    rows = spark.createDataFrame([(1.0, 2, 3, 4.0)], "FH double, FC long, DM long, SensorAVG double")
    got = EX.explain(rows, [EX.Leaf("Maintenance", 0.75)]).first()
    assert got["verdict"] == "Maintenance" and all(got[f"{n}_{s}"] is None for n in EX.BOUND_NAMES.values() for s in ("above", "upto"))
