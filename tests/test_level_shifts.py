"""Level shifts against trying out every cut, and on planted shifts."""

import datetime as dt
import itertools

import numpy as np

from aeromaint.operators import level_shifts as LS


def cheapest_cut(values):
    n = len(values)
    price = np.mean(np.diff(values) ** 2) * np.log(n)
    best = None
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))
            if best is None or cost < best[0] - 1e-9:
                best = cost, [0, *cuts]
    return best[1]


def test_cuts_equal_trying_out_all():
    rng = np.random.default_rng(3)
    for _ in range(60):
        values = rng.normal(size=rng.integers(2, 11)) + rng.choice([0, 6], size=1) * (np.arange(1) > 0)
        values[len(values) // 2:] += rng.choice([0.0, 4.0, 9.0])
        assert LS.run_starts(values) == cheapest_cut(values)
        assert LS.run_starts(values + 1000) == LS.run_starts(values)


def test_planted_shifts_are_found_and_steady_series_stay_whole(spark):
    rng = np.random.default_rng(9)
    day = dt.date(2015, 1, 1)
    series = {
        "XY-STEADY": 50 + rng.normal(size=300), "XY-SHIFTS": np.repeat([50.0, 58.0, 54.0], 100) + rng.normal(size=300),
        "XY-SAME": np.full(50, 7.0), "XY-ONE": np.array([3.0]), "XY-STEP": np.repeat([1.0, 2.0], 20),
    }
    rows = [(a, day + dt.timedelta(days=2 * i), float(v), 1) for a, values in series.items() for i, v in enumerate(values)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([tuple(r) for r in rows], "aircraft_id string, day date, SensorAVG double, n_flights long")
    got = LS.level_shifts(frame).orderBy("aircraft_id", "start_day").collect()
    runs = {a: [r["n_days"] for r in got if r["aircraft_id"] == a] for a in series}
    assert runs["XY-STEADY"] == [300] and runs["XY-SAME"] == [50] and runs["XY-ONE"] == [1] and runs["XY-STEP"] == [20, 20]
    assert np.abs(np.cumsum(runs["XY-SHIFTS"]) - [100, 200, 300]).max() <= 2
    changes = [r["change"] for r in got if r["aircraft_id"] == "XY-SHIFTS"]
    assert changes[0] is None and abs(changes[1] - 8) < 1 and abs(changes[2] + 4) < 1
    assert LS.level_shifts(frame.limit(0)).count() == 0
