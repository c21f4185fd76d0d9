"""Days on which an aircraft's sensor settles at a new level.

An aircraft's daily averages are cut into runs around a mean each, so that the
squared distances to these means plus a price per run are least.  The price
grows with the noise between neighbouring days, which keeps a steady but noisy
sensor in one run.  The best cut of all is found exactly, from the best cuts of
every shorter series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aeromaint import schema as S

SAME_LEVEL = 1e-6
# Differences between costs below this share of all squares are rounding.
ROUNDING = 1e-12

RUNS = f"{S.AIRCRAFT} string, start_day date, end_day date, n_days long, level double, change double"


def run_starts(values: np.ndarray) -> list[int]:
    """Where the runs of the cheapest cut begin; of equally cheap cuts one with the fewest runs."""
    n = len(values)
    if np.ptp(values) <= SAME_LEVEL:
        return [0]
    x = values - values.mean()
    price = np.mean(np.diff(x) ** 2) * np.log(n)  # twice the noise, which is half this mean
    sums, squares = (np.concatenate([[0.0], np.cumsum(y)]) for y in (x, x * x))
    tie = ROUNDING * max(squares[-1], price)
    cost, runs, start = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for end in range(1, n + 1):
        length = np.arange(end, 0, -1)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length
        total = cost[:end] + np.maximum(spread, 0.0) + price
        cheapest = np.flatnonzero(total <= total.min() + tie)
        start[end] = cheapest[runs[cheapest].argmin()]
        cost[end], runs[end] = total[start[end]], runs[start[end]] + 1
    starts, at = [], n
    while at:
        at = int(start[at])
        starts.append(at)
    return starts[::-1]


def level_shifts(sensor_avg: DataFrame) -> DataFrame:
    """One row per run of ``daily_sensor_avg``: its days, level and the change from the run before.

    An aircraft has one value a day at most, so the series handed to a task is
    bounded by the calendar, however many flights it flew.
    """
    def runs_of(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(S.DAY)
        values = series["SensorAVG"].to_numpy()
        starts = run_starts(values)
        ends = [*starts[1:], len(values)]
        levels = pd.Series([values[a:b].mean() for a, b in zip(starts, ends)])
        days = series[S.DAY].to_numpy()
        return pd.DataFrame({
            S.AIRCRAFT: series[S.AIRCRAFT].iloc[0], "start_day": days[starts], "end_day": days[np.subtract(ends, 1)],
            "n_days": np.subtract(ends, starts), "level": levels, "change": levels.diff()})

    return sensor_avg.select(*S.KEYS, "SensorAVG").groupBy(S.AIRCRAFT).applyInPandas(runs_of, RUNS)
